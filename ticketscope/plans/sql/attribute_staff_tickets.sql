-- attribute_staff_tickets
SELECT t.ticket_id, t.typed_name, count(i.investor_id) AS candidates,
       CASE WHEN count(i.investor_id) = 1 THEN min(i.investor_id) END AS investor_id,
       CASE WHEN count(i.investor_id) = 1 THEN min(i.entity_id) END AS entity_id,
       CASE WHEN count(i.investor_id) = 1 THEN min(i.relationship_manager_id) END AS relationship_manager_id,
       CASE WHEN count(i.investor_id) = 1 THEN min(e.partner_id) END AS partner_id,
       any_value(t.partner_id) AS label_partner_id
FROM (SELECT r.ticket_id, r.partner_id, trim(regexp_replace(l.requester_name_norm, '^(mr|mrs|ms|dr|prof)[.]? ', '')) AS typed_name
      FROM resolved_one r JOIN latest l USING (ticket_id) WHERE r.requester_type = 'internal_staff') t
LEFT JOIN stg_investors i ON i.full_name_norm = t.typed_name
LEFT JOIN stg_entities e ON e.entity_id = i.entity_id
GROUP BY 1, 2
