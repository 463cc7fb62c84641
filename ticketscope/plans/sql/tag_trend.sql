-- tag_trend
SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, tag, count(*) AS tag_rows,
       count(DISTINCT ticket_id) AS tickets FROM tags GROUP BY 1, 2
