WITH {{stored}},
typed AS (
    SELECT 'entities' AS table_name, id, name, entity_type AS old_type, id AS src, id AS dst
    FROM entities
    UNION ALL SELECT 'relations', id, from_name, relation_type, src, dst FROM edges
),
spellings AS (
    SELECT table_name, old_type, count(*) AS n,
        regexp_replace(lower(old_type), '[^\p{L}\p{N}]', '', 'g') AS folded
    FROM typed GROUP BY ALL
),
usual AS (
    SELECT table_name, old_type, if(folded = '', old_type, first_value(old_type)
        OVER (PARTITION BY table_name, folded ORDER BY n DESC, old_type)) AS new_type
    FROM spellings
)
SELECT table_name, id, name, old_type, new_type,
    if(id = min(id) OVER (PARTITION BY table_name, src, dst, new_type), 'retyped', 'removed') AS action
FROM typed JOIN usual USING (table_name, old_type)
QUALIFY action = 'removed' OR old_type <> new_type
