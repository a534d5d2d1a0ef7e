texts AS (
    FROM (
        SELECT 'name' AS field, id AS text_id, id AS entity_id, name, name AS text FROM entities
        UNION ALL SELECT 'type', id, id, name, entity_type FROM entities
        UNION ALL SELECT 'observation', id, entity_id, name, content FROM facts
        UNION ALL SELECT 'query', query_id, NULL, NULL, query FROM searches
    )
)
