-- contact_episodes
WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER (PARTITION BY investor_id ORDER BY created_at) + INTERVAL 168 HOUR, true) AS begins
    FROM resolved_one WHERE investor_id IS NOT NULL
),
numbered AS (
    SELECT *, CAST(sum(CAST(begins AS INTEGER)) OVER (PARTITION BY investor_id ORDER BY created_at) AS INTEGER) AS episode FROM marked
),
topics AS (
    SELECT investor_id, episode, trim(x.value) AS tag
    FROM numbered, unnest(string_split(tags, ',')) AS x(value)
    WHERE trim(x.value) <> '' GROUP BY 1, 2, 3 HAVING count(DISTINCT ticket_id) > 1
)
SELECT n.investor_id, n.episode, min(created_at) AS started_at, max(created_at) AS last_ticket_at, count(*) AS tickets,
       count(*) FILTER (resolved_at IS NULL) AS unresolved_tickets,
       (SELECT count(*) FROM topics t WHERE t.investor_id = n.investor_id AND t.episode = n.episode) AS repeated_topics
FROM numbered n GROUP BY 1, 2
