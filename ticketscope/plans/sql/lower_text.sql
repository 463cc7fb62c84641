-- lower_text
SELECT ticket_id, lower(replace(trim(requester_email), 'İ', 'i̇')) AS requester_email FROM helpdesk_tickets
