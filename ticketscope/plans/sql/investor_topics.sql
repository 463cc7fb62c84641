-- investor_topics
SELECT t.investor_id, s.investor_name, t.tag, count(*) AS tag_rows, count(DISTINCT t.ticket_id) AS tickets
FROM tags t JOIN investor_summary s ON t.investor_id = s.investor_id
WHERE t.investor_resolved GROUP BY t.investor_id, s.investor_name, t.tag
