-- stage_entities
SELECT * FROM stg_entities
