WITH {{stored}}, {{named}}, {{mentions}}
SELECT 'entities' AS table_name, id, name, 'requested' AS reason
FROM entities WHERE id IN (FROM doomed)
UNION ALL
SELECT 'observations', id, name, if(entity_id IN (FROM doomed), 'owned', 'mention') FROM facts
WHERE entity_id IN (FROM doomed)
    OR id IN (SELECT fact_id FROM mentions WHERE mentioned_id IN (FROM doomed))
UNION ALL
SELECT 'relations', id, from_name, 'linked' FROM edges
WHERE src IN (FROM doomed) OR dst IN (FROM doomed)
