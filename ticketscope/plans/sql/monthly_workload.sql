-- monthly_workload
WITH mo AS (
    SELECT ticket_month, CAST(sum(total_tickets) AS BIGINT) AS total_tickets,
           CAST(sum(high_or_urgent_tickets) AS BIGINT) AS high_or_urgent_tickets,
           CAST(sum(closes_in_month) AS BIGINT) AS closes_in_month,
           CAST(sum(upcoming_closes) AS BIGINT) AS upcoming_closes,
           CAST(sum(total_aum_closing_gbp) AS BIGINT) AS total_aum_closing_gbp,
           count(*) FILTER (WHERE is_pressure_month) AS pressure_cells
    FROM volume GROUP BY 1)
SELECT *, coalesce(total_tickets > (SELECT avg(total_tickets) FROM mo WHERE total_tickets > 0), FALSE) AS above_average FROM mo
