-- partner_summary
SELECT coalesce(p.partner_id, a.partner_id) AS partner_id, p.partner_name, p.partner_type,
       coalesce(a.total_tickets, 0) AS total_tickets, coalesce(a.fi, 0) AS tickets_from_investors,
       coalesce(a.fr, 0) AS tickets_from_rms, coalesce(a.fs, 0) AS tickets_from_internal,
       coalesce(a.fn, 0) AS tickets_name_matched, coalesce(a.hu, 0) AS high_or_urgent_tickets,
       coalesce(a.so, 0) AS tickets_still_open, round(a.av, 1) AS avg_resolution_hours
FROM stg_partners p FULL OUTER JOIN (
    SELECT partner_id, count(*) AS total_tickets,
           count(*) FILTER (WHERE requester_type = 'investor') AS fi,
           count(*) FILTER (WHERE requester_type = 'rm') AS fr,
           count(*) FILTER (WHERE requester_type = 'internal_staff') AS fs,
           count(*) FILTER (WHERE requester_type = 'personal_email_investor_match') AS fn,
           count(*) FILTER (WHERE priority IN ('high', 'urgent')) AS hu,
           count(*) FILTER (WHERE resolved_at IS NULL) AS so,
           avg(resolution_hours) FILTER (WHERE resolved_at IS NOT NULL) AS av
    FROM resolved GROUP BY partner_id) a ON p.partner_id = a.partner_id
