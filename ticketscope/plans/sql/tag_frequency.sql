-- tag_frequency
SELECT tag, count(*) AS tag_rows, count(DISTINCT ticket_id) AS tickets FROM tags GROUP BY tag
