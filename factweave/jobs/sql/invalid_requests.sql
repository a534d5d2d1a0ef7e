WITH fields AS (
    SELECT 'create_entities' AS tool, call_seq, item_ord,
        unnest(['name', 'entity_type', 'observations']) AS field,
        unnest([[name], [entity_type], observations]) AS texts
    FROM entity_requests
    UNION ALL
    SELECT tool, call_seq, item_ord,
        unnest(['entity_name', 'contents']), unnest([[entity_name], contents])
    FROM observation_requests WHERE tool = 'add_observations'
    UNION ALL
    SELECT tool, call_seq, item_ord, unnest(['from_name', 'to_name', 'relation_type']),
        unnest([[from_name], [to_name], [relation_type]])
    FROM relation_requests WHERE tool = 'create_relations'
)
SELECT tool, call_seq, item_ord, field,
    if(texts IS NOT NULL AND field IN ('observations', 'contents'), 'null_element', 'null_value')
        AS reason
FROM fields WHERE texts IS NULL OR list_count(texts) < len(texts)
