-- validate_ticket_export
SELECT ticket_id, updated_at, check_name FROM (
    SELECT ticket_id, updated_at, unnest(list_filter([
        CASE WHEN NOT coalesce(status IN ('open', 'pending', 'resolved', 'closed'), FALSE) THEN 'bad_status' END,
        CASE WHEN NOT coalesce(priority IN ('urgent', 'high', 'medium', 'low'), FALSE) THEN 'bad_priority' END,
        CASE WHEN coalesce(resolved_at < created_at, FALSE) THEN 'resolved_before_created' END,
        CASE WHEN requester_email IS NOT NULL AND NOT regexp_full_match(lower(replace(trim(requester_email), 'İ', 'i̇')), '[^@ 	]+@[^@ 	]+') THEN 'bad_email' END,
        CASE WHEN coalesce(status IN ('resolved', 'closed'), FALSE) <> (resolved_at IS NOT NULL) THEN 'status_time_mismatch' END
    ], lambda x: x IS NOT NULL)) AS check_name
    FROM helpdesk_tickets
)
