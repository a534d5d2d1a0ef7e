opened AS (
    SELECT id FROM entities WHERE name IN (SELECT name FROM name_requests WHERE tool = 'open_nodes')
),
doomed AS (
    SELECT id FROM entities
    WHERE name IN (SELECT name FROM name_requests WHERE tool = 'delete_entities')
)
