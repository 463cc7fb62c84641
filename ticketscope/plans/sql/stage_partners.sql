-- stage_partners
SELECT * FROM stg_partners
