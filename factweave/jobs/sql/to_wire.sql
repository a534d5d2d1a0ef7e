WITH {{stored}}, {{pages}}
SELECT name, entity_type AS "entityType", observations, page FROM pages
UNION ALL BY NAME
SELECT from_name AS "from", to_name AS "to", relation_type AS "relationType" FROM edges
