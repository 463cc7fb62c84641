-- heavy_requesters
SELECT requester_email, count(*) AS est_rows FROM stg_tickets WHERE requester_email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.001 * (SELECT count(*) FROM stg_tickets)
