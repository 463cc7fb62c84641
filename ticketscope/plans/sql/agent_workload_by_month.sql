-- agent_workload_by_month
WITH given AS (SELECT DISTINCT ticket_id, agent_id, assigned_at FROM ticket_assignments),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month
    FROM latest
),
waiting AS (
    SELECT month, ticket_id, month + INTERVAL 1 MONTH AS at FROM months JOIN latest
      ON created_at < month + INTERVAL 1 MONTH AND (resolved_at IS NULL OR resolved_at >= month + INTERVAL 1 MONTH)
),
happened AS (
    SELECT date_trunc('month', assigned_at) AS month, agent_id, 1 AS received, 0 AS resolved, 0 AS backlog
    FROM given SEMI JOIN latest USING (ticket_id)
    UNION ALL
    SELECT date_trunc('month', l.resolved_at), g.agent_id, 0, 1, 0
    FROM latest l ASOF LEFT JOIN given g ON g.ticket_id = l.ticket_id AND l.resolved_at > g.assigned_at WHERE l.resolved_at IS NOT NULL
    UNION ALL
    SELECT w.month, g.agent_id, 0, 0, 1 FROM waiting w ASOF LEFT JOIN given g ON g.ticket_id = w.ticket_id AND w.at > g.assigned_at
)
SELECT h.month, h.agent_id, any_value(trim(a.name)) AS agent_name, any_value(a.team) AS team,
       CAST(sum(received) AS BIGINT) AS received, CAST(sum(resolved) AS BIGINT) AS resolved, CAST(sum(backlog) AS BIGINT) AS backlog
FROM happened h SEMI JOIN months m ON h.month = m.month LEFT JOIN agents a ON a.agent_id = h.agent_id
GROUP BY 1, 2
