WITH {{calls}},
turns AS (
    SELECT name, call_seq, item_ord, i.entity_type, e.entity_type AS stored_type,
        tool = 'create_entities' AS creates,
        creates <> coalesce(
            lag(creates) OVER (PARTITION BY name ORDER BY call_seq, item_ord), e.id IS NOT NULL
        ) AS effective
    FROM items i LEFT JOIN entities e USING (name) WHERE tool LIKE '%entities'
)
SELECT name, arg_max(creates, call_seq) AS present,
    CASE WHEN present
        THEN coalesce(arg_max(entity_type, call_seq) FILTER (effective), any_value(stored_type))
    END AS entity_type,
    count(*) FILTER (effective AND creates) AS n_creates,
    count(*) FILTER (effective AND NOT creates) AS n_deletes,
    max(call_seq) FILTER (effective) AS changed_seq
FROM turns GROUP BY name
