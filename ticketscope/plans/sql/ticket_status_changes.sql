-- ticket_status_changes
SELECT ticket_id, from_status, to_status, from_updated_at, changed_at FROM (
    SELECT ticket_id, lag(status) OVER w AS from_status, status AS to_status,
           lag(updated_at) OVER w AS from_updated_at, updated_at AS changed_at
    FROM (SELECT DISTINCT ticket_id, updated_at, status FROM helpdesk_tickets)
    WINDOW w AS (PARTITION BY ticket_id ORDER BY updated_at)
) WHERE from_updated_at IS NOT NULL AND from_status IS DISTINCT FROM to_status
