WITH {{named}}
SELECT id, name, entity_type FROM entities JOIN opened USING (id)
