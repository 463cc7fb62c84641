-- hour_difference
SELECT ticket_id, CAST(date_diff('day', CAST(created_at AS DATE), CAST(resolved_at AS DATE)) * 24
       + hour(resolved_at) - hour(created_at) AS BIGINT) AS resolution_hours FROM stg_tickets
