WITH {{stored}}
SELECT 'entity' AS kind, name, entity_type AS value, '' AS target, id, created_at FROM entities
UNION ALL SELECT 'observation', name, content, '', id, created_at FROM facts
UNION ALL SELECT 'relation', from_name, relation_type, to_name, id, created_at FROM edges
