deletions AS (FROM observation_requests WHERE tool = 'delete_observations'),
deleted AS (
    SELECT entity_name AS name, unnest(contents) AS content FROM deletions
    WHERE call_seq NOT IN (
        SELECT call_seq FROM deletions JOIN entities ON name = entity_name WHERE contents IS NULL
    )
)
