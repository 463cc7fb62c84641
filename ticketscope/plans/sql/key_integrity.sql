-- key_integrity: one row per named check
SELECT * FROM (VALUES
  ('tickets_repeated_id', (SELECT count(*) FROM (SELECT ticket_id FROM helpdesk_tickets WHERE ticket_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('investors_repeated_id', (SELECT count(*) FROM (SELECT investor_id FROM investors WHERE investor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('entities_repeated_id', (SELECT count(*) FROM (SELECT entity_id FROM entities WHERE entity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('managers_repeated_id', (SELECT count(*) FROM (SELECT rm_id FROM managers WHERE rm_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('partners_repeated_id', (SELECT count(*) FROM (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('closes_repeated_id', (SELECT count(*) FROM (SELECT close_id FROM fund_closes WHERE close_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('investors_orphan_entity', (SELECT count(*) FROM investors i WHERE i.entity_id IS NOT NULL AND i.entity_id NOT IN (SELECT entity_id FROM entities WHERE entity_id IS NOT NULL))),
  ('investors_orphan_manager', (SELECT count(*) FROM investors i WHERE i.relationship_manager_id IS NOT NULL AND i.relationship_manager_id NOT IN (SELECT rm_id FROM managers WHERE rm_id IS NOT NULL))),
  ('entities_orphan_partner', (SELECT count(*) FROM entities e WHERE e.partner_id IS NOT NULL AND e.partner_id NOT IN (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL))),
  ('managers_orphan_partner', (SELECT count(*) FROM managers m WHERE m.partner_id IS NOT NULL AND m.partner_id NOT IN (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL))),
  ('closes_orphan_partner', (SELECT count(*) FROM fund_closes c WHERE c.partner_id IS NOT NULL AND c.partner_id NOT IN (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL))),
  ('investors_shared_email', (SELECT count(*) FROM (SELECT email FROM stg_investors WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('partners_shared_name', (SELECT count(*) FROM (SELECT partner_name FROM stg_partners WHERE partner_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('summary_repeated_investor', (SELECT count(*) FROM (SELECT investor_id FROM investor_summary GROUP BY 1 HAVING count(*) > 1))),
  ('volume_repeated_cell', (SELECT count(*) FROM (SELECT ticket_month, partner_id FROM volume WHERE partner_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))),
  ('null_keys', (SELECT count(*) FROM helpdesk_tickets WHERE ticket_id IS NULL) + (SELECT count(*) FROM investors WHERE investor_id IS NULL)
      + (SELECT count(*) FROM entities WHERE entity_id IS NULL) + (SELECT count(*) FROM managers WHERE rm_id IS NULL)
      + (SELECT count(*) FROM partners WHERE partner_id IS NULL) + (SELECT count(*) FROM fund_closes WHERE close_id IS NULL))
) AS t(check_name, violations)
