-- manager_ticket_summary
SELECT m.rm_id, m.rm_name, m.partner_id,
       coalesce((SELECT count(*) FROM resolved r WHERE r.rm_id = m.rm_id), 0) AS tickets_raised,
       coalesce(b.n, 0) AS book_investors,
       CAST(coalesce(s.t, 0) AS BIGINT) AS book_tickets,
       CASE WHEN coalesce(b.n, 0) > 0 THEN coalesce(s.t, 0) / b.n END AS book_tickets_per_investor
FROM stg_managers m
LEFT JOIN (SELECT relationship_manager_id, count(*) AS n FROM stg_investors GROUP BY 1) b ON b.relationship_manager_id = m.rm_id
LEFT JOIN (SELECT rm_id, sum(total_tickets) AS t FROM investor_summary GROUP BY 1) s ON s.rm_id = m.rm_id
