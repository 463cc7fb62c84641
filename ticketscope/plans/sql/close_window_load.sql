-- close_window_load
WITH blocks AS (
    SELECT partner_id, m AS close_month, w AS week, closes, aum,
           CASE WHEN w < 0 THEN m + w * INTERVAL 7 DAY WHEN w = 0 THEN m
                ELSE m + INTERVAL 1 MONTH + (w - 1) * INTERVAL 7 DAY END AS lo,
           CASE WHEN w < 0 THEN m + (w + 1) * INTERVAL 7 DAY WHEN w = 0 THEN m + INTERVAL 1 MONTH
                ELSE m + INTERVAL 1 MONTH + w * INTERVAL 7 DAY END AS hi
    FROM (SELECT partner_id, CAST(date_trunc('month', scheduled_close_date) AS TIMESTAMP) AS m, count(*) AS closes,
                 CAST(coalesce(sum(total_committed_aum), 0) AS BIGINT) AS aum
          FROM stg_closes WHERE partner_id IS NOT NULL GROUP BY 1, 2),
         (SELECT CAST(unnest(range(-4, 5)) AS INTEGER) AS w)
),
kinds AS (SELECT unnest(['investor', 'rm', 'internal_staff', 'personal_email_investor_match']) AS requester_type)
SELECT b.partner_id, b.close_month, b.week, k.requester_type, count(r.ticket_id) AS tickets,
       count(r.ticket_id) / date_diff('day', b.lo, b.hi) AS tickets_per_day, b.closes, b.aum
FROM blocks b CROSS JOIN kinds k
LEFT JOIN resolved_one r ON r.partner_id = b.partner_id AND r.requester_type = k.requester_type
                        AND r.created_at >= b.lo AND r.created_at < b.hi
WHERE b.lo >= (SELECT date_trunc('month', min(created_at)) FROM resolved_one)
  AND b.hi <= (SELECT date_trunc('month', max(created_at)) + INTERVAL 1 MONTH FROM resolved_one)
GROUP BY b.partner_id, b.close_month, b.week, k.requester_type, b.lo, b.hi, b.closes, b.aum
