-- round_number
SELECT partner_id, round(avg(resolution_hours) FILTER (WHERE is_resolved), 1) AS avg_resolution_hours FROM resolved GROUP BY partner_id
