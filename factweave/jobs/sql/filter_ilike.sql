SELECT id, name, entity_type FROM entities
WHERE name ILIKE '%har_or%' OR entity_type ILIKE '%har_or%'
