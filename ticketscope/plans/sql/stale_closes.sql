-- stale_closes
SELECT close_id, fund_name, partner_id, scheduled_close_date,
       CAST(date_diff('day', scheduled_close_date, DATE '2026-07-01') AS INTEGER) AS days_overdue
FROM stg_closes WHERE close_status = 'upcoming' AND scheduled_close_date < DATE '2026-07-01'
