-- stream_ticket_counts
SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS ticket_month, status, count(*) AS tickets
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) AS rn FROM helpdesk_tickets) WHERE rn = 1)
GROUP BY 1, 2
