pages AS (
    SELECT e.name, coalesce((pos - 1) // 1000, 0)::INT AS page, e.entity_type,
        coalesce(list(content ORDER BY pos) FILTER (pos IS NOT NULL), []) AS observations
    FROM entities e LEFT JOIN facts f ON f.entity_id = e.id
    GROUP BY ALL
)
