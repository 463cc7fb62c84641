-- filter_like
SELECT ticket_id, requester_email FROM stg_tickets WHERE requester_email IN (SELECT requester_email FROM staff_flag)
