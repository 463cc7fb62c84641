-- investor_patterns
SELECT investor_id, total_tickets,
       tickets_urgent / total_tickets AS urgent_share, tickets_high / total_tickets AS high_share,
       tickets_medium / total_tickets AS medium_share, tickets_low / total_tickets AS low_share,
       avg_resolution_hours, max_resolution_hours,
       CAST(date_diff('day', CAST(last_ticket_at AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_last_ticket,
       CAST(date_diff('day', CAST(first_ticket_at AS DATE), CAST(last_ticket_at AS DATE)) AS INTEGER) AS active_days
FROM investor_summary WHERE total_tickets > 0
