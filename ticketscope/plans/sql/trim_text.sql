-- trim_text
SELECT ticket_id, trim(requester_name) AS requester_name FROM helpdesk_tickets
