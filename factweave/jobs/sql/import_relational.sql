SELECT 'entities' AS source_table, id, name, NULL::VARCHAR AS target, entity_type AS value,
    created_at, 'loaded' AS status
FROM entities
UNION ALL
SELECT 'observations', o.id, name, NULL, content, o.created_at, if(e.id IS NULL, 'orphan', 'loaded')
FROM observations o LEFT JOIN entities e ON e.id = o.entity_id
UNION ALL
SELECT 'relations', r.id, s.name, t.name, relation_type, r.created_at,
    if(s.id IS NULL OR t.id IS NULL, 'orphan', 'loaded')
FROM relations r
LEFT JOIN entities s ON s.id = r.from_entity_id
LEFT JOIN entities t ON t.id = r.to_entity_id
