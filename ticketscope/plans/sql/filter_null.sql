-- filter_null
SELECT ticket_id, resolved_at IS NOT NULL AS is_resolved, partner_label IS NULL AS has_no_label FROM stg_tickets
