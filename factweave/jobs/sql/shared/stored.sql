facts AS (
    SELECT o.*, e.name, e.entity_type,
        row_number() OVER (PARTITION BY e.id ORDER BY o.created_at NULLS LAST, o.id) AS pos
    FROM observations o JOIN entities e ON e.id = o.entity_id
),
edges AS (
    SELECT r.id, s.id AS src, t.id AS dst, r.relation_type, r.created_at,
        s.name AS from_name, t.name AS to_name, s.entity_type AS from_type, t.entity_type AS to_type
    FROM relations r
    JOIN entities s ON s.id = r.from_entity_id
    JOIN entities t ON t.id = r.to_entity_id
),
neighbors AS (
    SELECT DISTINCT unnest([e.src, e.dst]) AS src, unnest([e.dst, e.src]) AS dst
    FROM edges e WHERE e.src <> e.dst
)
