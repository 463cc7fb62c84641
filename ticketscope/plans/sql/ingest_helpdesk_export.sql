-- ingest_helpdesk_export
SELECT ticket_id, requester_email, requester_name, subject, status, priority, created_at, resolved_at, updated_at, tags, partner_label FROM helpdesk_tickets
