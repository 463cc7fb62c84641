-- join_inner
SELECT i.investor_id, e.entity_id, e.entity_name, p.partner_id, p.partner_name
FROM stg_investors i JOIN stg_entities e ON i.entity_id = e.entity_id JOIN stg_partners p ON e.partner_id = p.partner_id
