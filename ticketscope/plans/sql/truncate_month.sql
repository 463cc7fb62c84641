-- truncate_month
SELECT ticket_id, CAST(date_trunc('month', created_at) AS TIMESTAMP) AS ticket_month FROM stg_tickets
