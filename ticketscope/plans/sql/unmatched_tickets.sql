-- unmatched_tickets
SELECT r.ticket_id, r.requester_email, r.requester_name,
       CASE WHEN r.requester_email IS NULL THEN 'null_email'
            WHEN r.requester_email IN (SELECT email FROM stg_investors WHERE email IS NOT NULL) THEN 'investor_entity_missing'
            ELSE 'no_name_match' END AS reason
FROM resolved_one r WHERE r.requester_type = 'unresolved'
