-- mart_reconciliation
SELECT *, expected = actual AS passed FROM (VALUES
  ('volume_tickets', (SELECT count(*) FROM resolved), (SELECT CAST(sum(total_tickets) AS BIGINT) FROM volume)),
  ('volume_closes', (SELECT count(*) FROM stg_closes), (SELECT CAST(sum(closes_in_month) AS BIGINT) FROM volume)),
  ('tag_rows', (SELECT CAST(sum(length(tags) - length(replace(tags, ',', '')) + 1) AS BIGINT) FROM resolved WHERE tags IS NOT NULL), (SELECT count(*) FROM tags)),
  ('summary_tickets', (SELECT count(*) FROM resolved WHERE investor_resolved AND investor_id IN (SELECT investor_id FROM investor_summary)), (SELECT CAST(sum(total_tickets) AS BIGINT) FROM investor_summary)),
  ('one_per_ticket', (SELECT count(DISTINCT ticket_id) FROM stg_tickets), (SELECT count(*) FROM resolved_one))
) AS t(check_name, expected, actual)
