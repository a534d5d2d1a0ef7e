WITH {{stored}},
days AS (
    SELECT created_at::DATE AS day, count(*) FILTER (kind = 'entity') AS new_entities,
        count(*) FILTER (kind = 'fact') AS new_facts, count(*) FILTER (kind = 'edge') AS new_edges
    FROM (
        SELECT 'entity' AS kind, created_at FROM entities
        UNION ALL SELECT 'fact', created_at FROM facts
        UNION ALL SELECT 'edge', created_at FROM edges
    )
    WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(new_entities) OVER so_far)::BIGINT AS total_entities,
    (sum(new_facts) OVER so_far)::BIGINT AS total_facts,
    (sum(new_edges) OVER so_far)::BIGINT AS total_edges
FROM days WINDOW so_far AS (ORDER BY day)
