SELECT id, name, entity_type FROM entities
WHERE id IN (SELECT entity_id FROM observations WHERE content ILIKE '%ferry%')
