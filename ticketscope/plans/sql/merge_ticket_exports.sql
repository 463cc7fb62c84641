-- merge_ticket_exports
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) AS rn FROM helpdesk_tickets) WHERE rn = 1
