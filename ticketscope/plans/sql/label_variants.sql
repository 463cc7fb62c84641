-- label_variants
SELECT l.canonical_partner_name, count(*) AS spellings,
       CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS ticket_rows,
       (SELECT count(DISTINCT partner_id) FROM label_map x WHERE x.canonical_partner_name IS NOT DISTINCT FROM l.canonical_partner_name) AS partner_ids
FROM (SELECT DISTINCT partner_label, canonical_partner_name FROM label_map) l
LEFT JOIN (SELECT partner_label, count(*) AS rows FROM stg_tickets WHERE partner_label IS NOT NULL GROUP BY 1) c
  ON l.partner_label = c.partner_label
GROUP BY l.canonical_partner_name
