-- tickets_by_country
SELECT country, count(*) AS investors, count(*) FILTER (WHERE total_tickets > 0) AS investors_with_tickets,
       CAST(sum(total_tickets) AS BIGINT) AS total_tickets, sum(total_tickets) / count(*) AS tickets_per_investor
FROM investor_summary GROUP BY country
