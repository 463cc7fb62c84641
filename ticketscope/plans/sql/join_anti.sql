-- join_anti
SELECT ticket_id, requester_email FROM stg_tickets
WHERE requester_email IS NOT NULL
  AND requester_email NOT IN (SELECT email FROM stg_investors WHERE email IS NOT NULL)
  AND requester_email NOT IN (SELECT email FROM stg_managers WHERE email IS NOT NULL)
