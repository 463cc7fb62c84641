-- join_unnest
SELECT ticket_id, x.value AS tag FROM stg_tickets, unnest(string_split(tags, ',')) AS x(value)
