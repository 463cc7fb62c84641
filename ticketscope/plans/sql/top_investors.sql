-- top_investors
SELECT CAST(row_number() OVER (ORDER BY total_tickets DESC, investor_id) AS INTEGER) AS rank,
       investor_id, investor_name, partner_name, total_tickets, tickets_urgent, avg_resolution_hours
FROM investor_summary ORDER BY total_tickets DESC, investor_id LIMIT 20
