-- stage_tickets
SELECT * FROM stg_tickets
