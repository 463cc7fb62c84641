-- coalesce_default
SELECT i.investor_id, coalesce(m.total_tickets, 0) AS total_tickets FROM stg_investors i LEFT JOIN investor_metrics m ON i.investor_id = m.investor_id
