-- min_max
SELECT partner_id, min(created_at) AS first_ticket_at, max(created_at) AS last_ticket_at,
       max(resolution_hours) AS max_resolution_hours FROM resolved GROUP BY partner_id
