-- pressure_months
SELECT ticket_month, partner_id, partner_name, total_tickets, closes_in_month, upcoming_closes,
       cancelled_closes, total_aum_closing_gbp FROM volume WHERE is_pressure_month
