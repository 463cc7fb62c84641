-- upcoming_close_calendar
SELECT CAST(date_trunc('month', c.scheduled_close_date) AS TIMESTAMP) AS close_month, c.partner_id,
       any_value(p.partner_name) AS partner_name, count(*) AS closes,
       CAST(coalesce(sum(c.total_committed_aum), 0) AS BIGINT) AS aum, count(DISTINCT c.fund_id) AS funds
FROM stg_closes c LEFT JOIN stg_partners p ON c.partner_id = p.partner_id
WHERE c.close_status = 'upcoming' AND c.scheduled_close_date >= DATE '2026-07-01'
  AND c.scheduled_close_date < DATE '2026-07-01' + INTERVAL 6 MONTH
GROUP BY 1, 2
