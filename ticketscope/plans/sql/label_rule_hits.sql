-- label_rule_hits
SELECT r.rule_order, r.keyword, r.canonical_name,
       count(l.partner_label) AS labels_any,
       count(l.partner_label) FILTER (WHERE l.first_rule = r.rule_order) AS labels_first,
       CAST(coalesce(sum(l.rows) FILTER (WHERE l.first_rule = r.rule_order), 0) AS BIGINT) AS ticket_rows_first,
       count(l.partner_label) > 0 AND count(l.partner_label) FILTER (WHERE l.first_rule = r.rule_order) = 0 AS shadowed
FROM label_rules r
LEFT JOIN (
    SELECT c.partner_label, c.rows,
           (SELECT min(rule_order) FROM label_rules x WHERE contains(c.partner_label, x.keyword)) AS first_rule
    FROM (SELECT partner_label, count(*) AS rows FROM stg_tickets WHERE partner_label IS NOT NULL GROUP BY 1) c
) l ON contains(l.partner_label, r.keyword)
GROUP BY r.rule_order, r.keyword, r.canonical_name
