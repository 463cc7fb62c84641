-- stage_closes
SELECT * FROM stg_closes
