-- requester_breakdown
SELECT requester_type, count(*) AS tickets, count(*) / (SELECT count(*) FROM resolved_one) AS share,
       count(*) FILTER (WHERE investor_id IS NULL) AS without_investor,
       count(*) FILTER (WHERE is_ambiguous_match) AS ambiguous
FROM resolved_one GROUP BY requester_type
