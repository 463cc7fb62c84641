-- open_backlog_by_month
SELECT m.month,
       (SELECT count(*) FROM resolved_one r WHERE r.created_at >= m.month AND r.created_at < m.month + INTERVAL 1 MONTH) AS opened,
       (SELECT count(*) FROM resolved_one r WHERE r.resolved_at >= m.month AND r.resolved_at < m.month + INTERVAL 1 MONTH) AS resolved,
       (SELECT count(*) FROM resolved_one r WHERE r.created_at < m.month + INTERVAL 1 MONTH
            AND (r.resolved_at IS NULL OR r.resolved_at >= m.month + INTERVAL 1 MONTH)) AS backlog
FROM (SELECT CAST(unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month
      FROM resolved_one) m
