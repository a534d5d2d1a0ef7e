WITH {{stored}}
SELECT 'entity' AS kind, name, entity_type AS value, '' AS target,
    row_number() OVER (ORDER BY name) AS pos
FROM entities
UNION ALL SELECT 'observation', name, content, '', pos FROM facts
UNION ALL SELECT 'relation', from_name, relation_type, to_name,
    row_number() OVER (ORDER BY from_name, to_name, relation_type)
FROM edges
