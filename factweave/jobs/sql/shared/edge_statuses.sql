resolved AS (
    SELECT r.*,
        EXISTS (FROM entities WHERE name = from_name) AS from_found,
        EXISTS (FROM entities WHERE name = to_name) AS to_found
    FROM relation_requests r WHERE tool = 'create_relations'
),
checked AS (
    SELECT *, bool_or(from_found AND to_found AND relation_type IS NULL)
        OVER (PARTITION BY call_seq) AS failed
    FROM resolved
),
statuses AS (
    SELECT call_seq, item_ord, called_at, from_name, to_name, relation_type, CASE
        WHEN failed THEN 'failed'
        WHEN NOT (from_found AND to_found) THEN 'skipped'
        WHEN edges.id IS NULL AND row_number() OVER (
            PARTITION BY from_name, to_name, relation_type, failed ORDER BY call_seq, item_ord
        ) = 1 THEN 'created'
        ELSE 'exists' END AS status
    FROM checked LEFT JOIN edges USING (from_name, to_name, relation_type)
)
