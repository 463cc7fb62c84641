-- cast_temporal
SELECT close_id, CAST(scheduled_close_date AS DATE) AS scheduled_close_date FROM fund_closes
