WITH {{stored}}, {{named}}
SELECT 'observation' AS kind, name, content AS value, '' AS target, id
FROM facts WHERE entity_id NOT IN (FROM doomed)
UNION ALL
SELECT 'relation', from_name, relation_type, to_name, id
FROM edges WHERE src NOT IN (FROM doomed) AND dst NOT IN (FROM doomed)
