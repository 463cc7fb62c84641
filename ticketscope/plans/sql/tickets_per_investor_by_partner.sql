-- tickets_per_investor_by_partner
SELECT partner_id, any_value(partner_name) AS partner_name, count(*) AS investors,
       count(*) FILTER (WHERE total_tickets > 0) AS investors_with_tickets,
       CAST(sum(total_tickets) AS BIGINT) AS total_tickets, sum(total_tickets) / count(*) AS tickets_per_investor,
       count(*) FILTER (WHERE is_rm_managed) / count(*) AS rm_managed_share
FROM investor_summary GROUP BY partner_id
