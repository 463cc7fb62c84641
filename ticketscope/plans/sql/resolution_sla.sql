SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, partner_id, count(*) AS tickets,
       count(resolved_at) AS resolved_tickets,
       count(*) FILTER (resolution_hours <= 24) / count(*) AS share_24h,
       count(*) FILTER (resolution_hours <= 72) / count(*) AS share_72h,
       count(*) FILTER (resolution_hours <= 168) / count(*) AS share_168h
FROM resolved_one GROUP BY ALL
