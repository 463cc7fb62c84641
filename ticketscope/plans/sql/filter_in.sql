-- filter_in
SELECT ticket_id, status, priority FROM stg_tickets WHERE priority IN ('high', 'urgent') OR status IN ('resolved', 'closed')
