-- replace_table
SELECT * FROM stg_tickets
