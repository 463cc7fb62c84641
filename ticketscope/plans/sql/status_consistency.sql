-- status_consistency
SELECT ticket_id, status, created_at, resolved_at,
       CASE WHEN coalesce(status IN ('resolved', 'closed'), FALSE) THEN 'resolved_without_time' ELSE 'time_without_resolution' END AS issue
FROM stg_tickets WHERE coalesce(status IN ('resolved', 'closed'), FALSE) <> (resolved_at IS NOT NULL)
