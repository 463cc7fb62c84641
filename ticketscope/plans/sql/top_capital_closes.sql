-- top_capital_closes
SELECT CAST(row_number() OVER (ORDER BY total_aum_closing_gbp DESC, ticket_month, partner_id NULLS LAST, total_tickets) AS INTEGER) AS rank,
       ticket_month, partner_id, partner_name, total_aum_closing_gbp, closes_in_month, total_tickets
FROM volume ORDER BY total_aum_closing_gbp DESC, ticket_month, partner_id NULLS LAST, total_tickets LIMIT 10
