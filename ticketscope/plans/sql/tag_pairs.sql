-- tag_pairs
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tickets
FROM (SELECT DISTINCT ticket_id, trim(x.value) AS tag FROM resolved_one, unnest(string_split(tags, ',')) AS x(value)) a
JOIN (SELECT DISTINCT ticket_id, trim(x.value) AS tag FROM resolved_one, unnest(string_split(tags, ',')) AS x(value)) b
  ON a.ticket_id = b.ticket_id AND a.tag < b.tag COLLATE "C"
WHERE a.tag <> '' AND b.tag <> ''
GROUP BY 1, 2
