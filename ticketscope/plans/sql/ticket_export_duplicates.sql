-- ticket_export_duplicates
SELECT ticket_id, count(*) AS row_count, count(DISTINCT updated_at) AS versions,
       count(*) - count(DISTINCT (requester_email, requester_name, subject, status, priority, created_at, resolved_at, updated_at, tags, partner_label)) AS exact_repeats,
       max(updated_at) AS latest_updated_at
FROM helpdesk_tickets GROUP BY ticket_id HAVING count(*) > 1
