additions AS (FROM observation_requests WHERE tool = 'add_observations'),
offered AS (
    SELECT call_seq, item_ord, (generate_subscripts(contents, 1) - 1)::INT AS list_ord,
        entity_name, unnest(contents) AS content
    FROM additions
)
