SELECT 'entity' AS kind, name, entity_type AS value, '' AS target, 0::BIGINT AS pos
FROM entities WHERE id IN (FROM chosen)
UNION ALL
SELECT 'observation', name, content, '', pos FROM facts WHERE entity_id IN (FROM chosen)
UNION ALL
SELECT 'relation', from_name, relation_type, to_name, 0
FROM edges WHERE src IN (FROM chosen) AND dst IN (FROM chosen)
