-- scalar_subquery
SELECT month, partner_id, total_tickets FROM spine WHERE total_tickets > (SELECT avg(total_tickets) FROM spine WHERE total_tickets > 0)
