-- cancellations_vs_tickets
SELECT cancelled_closes, count(*) AS cells, avg(total_tickets) AS avg_total_tickets,
       avg(high_or_urgent_tickets) AS avg_high_or_urgent, count(*) FILTER (WHERE is_pressure_month) AS pressure_cells
FROM volume GROUP BY cancelled_closes
