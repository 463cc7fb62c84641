-- requester_domains
SELECT d.domain, count(*) AS ticket_rows, count(DISTINCT requester_email) AS distinct_emails,
       count(DISTINCT ticket_id) AS distinct_tickets,
       coalesce(d.domain IN (SELECT domain FROM staff_domains), FALSE) AS is_staff_domain
FROM (SELECT *, CASE WHEN contains(requester_email, '@') THEN regexp_extract(requester_email, '@([^@]*)$', 1) END AS domain
      FROM stg_tickets) d
GROUP BY d.domain
