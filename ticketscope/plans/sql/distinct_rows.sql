-- distinct_rows
SELECT DISTINCT * FROM helpdesk_tickets
