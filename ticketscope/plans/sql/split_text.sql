-- split_text
SELECT ticket_id, string_split(tags, ',') AS tag_pieces FROM helpdesk_tickets
