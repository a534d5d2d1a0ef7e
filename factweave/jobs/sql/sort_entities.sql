SELECT name, entity_type FROM entities ORDER BY name
