SELECT *, 'name' AS field, 'null_value' AS reason FROM entity_requests WHERE name IS NULL
UNION ALL SELECT *, 'entity_type', 'null_value' FROM entity_requests WHERE entity_type IS NULL
UNION ALL SELECT *, 'observations', 'null_value' FROM entity_requests WHERE observations IS NULL
UNION ALL SELECT *, 'observations', 'null_element' FROM entity_requests
WHERE list_count(observations) < len(observations)
