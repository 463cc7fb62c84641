-- stage_managers
SELECT * FROM stg_managers
