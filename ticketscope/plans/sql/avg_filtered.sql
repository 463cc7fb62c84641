-- avg_filtered
SELECT partner_id, avg(resolution_hours) FILTER (WHERE is_resolved) AS avg_resolution_hours FROM resolved GROUP BY partner_id
