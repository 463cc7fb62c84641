-- staff_name_audit
SELECT count(*) AS staff_tickets,
       count(*) FILTER (WHERE regexp_matches(requester_name_norm, '^(mr|mrs|ms|dr|prof)\.? ')) AS with_honorific,
       count(*) FILTER (WHERE requester_name_norm IN (SELECT full_name_norm FROM stg_investors WHERE full_name_norm IS NOT NULL)) AS matches_investor_name,
       count(*) FILTER (WHERE requester_name_norm IS NULL OR replace(split_part(requester_email, '@', 1), '.', ' ') <> requester_name_norm) AS name_unlike_email
FROM stg_tickets WHERE requester_email IN (SELECT requester_email FROM staff_flag)
