-- weekday_hour_load
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       count(*) AS tickets, count(*) FILTER (WHERE priority IN ('high', 'urgent')) AS high_or_urgent,
       count(*) / (SELECT count(*) FROM resolved_one) AS share
FROM resolved_one GROUP BY 1, 2
