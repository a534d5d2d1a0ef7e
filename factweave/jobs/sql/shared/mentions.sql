mentions AS (
    SELECT f.id AS fact_id, f.entity_id, f.name, e.id AS mentioned_id, e.name AS mentioned_name
    FROM (
        SELECT *, regexp_replace(' ' || lower(content) || ' ', '[^\pL\pN]+', ' ', 'g') AS spaced
        FROM facts
    ) f JOIN (
        SELECT *, regexp_replace(' ' || lower(name) || ' ', '[^\pL\pN]+', ' ', 'g') AS spaced
        FROM entities
    ) e ON e.spaced <> ' ' AND contains(f.spaced, e.spaced)
)
