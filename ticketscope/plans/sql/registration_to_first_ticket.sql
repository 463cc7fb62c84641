-- registration_to_first_ticket
SELECT investor_id, CAST(date_trunc('month', investor_registered_at) AS TIMESTAMP) AS registered_month,
       CAST(date_diff('day', CAST(investor_registered_at AS DATE), CAST(first_ticket_at AS DATE)) AS INTEGER) AS days_to_first_ticket,
       total_tickets FROM investor_summary WHERE total_tickets > 0
