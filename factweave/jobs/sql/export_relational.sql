WITH {{stored}},
serials AS (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM entities)
SELECT 'entities' AS table_name, new_id AS id, NULL::BIGINT AS entity_id,
    NULL::BIGINT AS to_entity_id, name, entity_type AS value, created_at
FROM entities e JOIN serials ON old_id = e.id
UNION ALL
SELECT 'observations', row_number() OVER (ORDER BY id), new_id, NULL, NULL, content, created_at
FROM facts JOIN serials ON old_id = entity_id
UNION ALL
SELECT 'relations', row_number() OVER (ORDER BY id), s.new_id, t.new_id, NULL, relation_type,
    created_at
FROM edges JOIN serials s ON s.old_id = src JOIN serials t ON t.old_id = dst
