-- stage_investors
SELECT * FROM stg_investors
