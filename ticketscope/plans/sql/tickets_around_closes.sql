-- tickets_around_closes
SELECT c.close_id, c.partner_id, c.scheduled_close_date, c.close_status,
       (SELECT count(*) FROM resolved_one r WHERE r.partner_id = c.partner_id
          AND CAST(r.created_at AS DATE) BETWEEN c.scheduled_close_date - 14 AND c.scheduled_close_date - 1) AS tickets_before,
       (SELECT count(*) FROM resolved_one r WHERE r.partner_id = c.partner_id
          AND CAST(r.created_at AS DATE) BETWEEN c.scheduled_close_date AND c.scheduled_close_date + 14) AS tickets_on_or_after
FROM stg_closes c WHERE c.partner_id IS NOT NULL
