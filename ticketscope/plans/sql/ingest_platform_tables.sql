-- ingest_platform_tables
SELECT * FROM (VALUES
  ('investors', (SELECT count(*) FROM investors), (SELECT count(*) FROM investors)),
  ('entities', (SELECT count(*) FROM entities), (SELECT count(*) FROM entities)),
  ('managers', (SELECT count(*) FROM managers), (SELECT count(*) FROM managers)),
  ('partners', (SELECT count(*) FROM partners), (SELECT count(*) FROM partners)),
  ('fund_closes', (SELECT count(*) FROM fund_closes), (SELECT count(*) FROM fund_closes)),
  ('label_rules', (SELECT count(*) FROM label_rules), (SELECT count(*) FROM label_rules)),
  ('staff_domains', (SELECT count(*) FROM staff_domains), (SELECT count(*) FROM staff_domains))
) AS t(table_name, rows_read, rows_written)
