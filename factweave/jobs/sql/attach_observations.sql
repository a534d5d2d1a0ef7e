SELECT name, entity_type, o.id AS fact_id, content
FROM entities e LEFT JOIN observations o ON o.entity_id = e.id
