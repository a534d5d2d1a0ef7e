referred AS (
    SELECT DISTINCT * FROM (
        SELECT tool, call_seq, item_ord, entity_name AS name FROM observation_requests
        UNION ALL SELECT tool, call_seq, item_ord, from_name FROM relation_requests
        UNION ALL SELECT tool, call_seq, item_ord, to_name FROM relation_requests
        UNION ALL SELECT tool, call_seq, item_ord, name FROM name_requests
    )
),
missing AS (FROM referred ANTI JOIN entities USING (name) WHERE name IS NOT NULL)
