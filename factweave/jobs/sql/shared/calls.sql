requests AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS request FROM call_log
),
tools (tool, list_field, text_fields, list_within) AS (
    VALUES ('create_entities', 'entities', ['$.name', '$.entityType'], '$.observations'),
        ('create_relations', 'relations', ['$.from', '$.to', '$.relationType'], NULL),
        ('add_observations', 'observations', ['$.entityName'], '$.contents'),
        ('delete_entities', 'entityNames', ['$'], NULL),
        ('delete_observations', 'deletions', ['$.entityName'], '$.observations'),
        ('delete_relations', 'relations', ['$.from', '$.to', '$.relationType'], NULL),
        ('read_graph', NULL, NULL, NULL),
        ('search_nodes', NULL, NULL, NULL),
        ('open_nodes', 'names', ['$'], NULL)
),
addressed AS (
    SELECT *, json_extract(request, '$.params.arguments.' || list_field) AS list
    FROM requests LEFT JOIN tools
    ON (request->>'$.method') = 'tools/call' AND (request->>'$.params.name') = tool
),
elements AS (
    SELECT *, list_transform(text_fields, lambda path: json_extract_string(item, path)) AS fields,
        json_extract(item, list_within) AS within
    FROM (
        SELECT call_seq, called_at, tool, text_fields, list_within,
            generate_subscripts(list->'$[*]', 1) - 1 AS item_ord, unnest(list->'$[*]') AS item
        FROM addressed
    )
),
misshapen AS (
    SELECT call_seq FROM elements
    WHERE len(list_filter(text_fields, lambda path: json_type(item, path) = 'VARCHAR'))
            < len(text_fields)
        OR (list_within IS NOT NULL AND json_type(within) IS DISTINCT FROM 'ARRAY')
        OR len(list_filter(json_type(within, '$[*]'), lambda kind: kind <> 'VARCHAR')) > 0
),
calls AS (
    SELECT *, CASE
        WHEN request IS NULL OR json_type(request) = 'NULL' THEN 'bad_json'
        WHEN (request->>'$.method') IN ('initialize', 'tools/list') THEN 'handshake'
        WHEN (request->>'$.method') IS DISTINCT FROM 'tools/call' THEN 'unknown_method'
        WHEN tool IS NULL THEN 'unknown_tool'
        WHEN tool = 'read_graph'
            OR (tool = 'search_nodes'
                AND json_type(request, '$.params.arguments.query') = 'VARCHAR')
            OR (json_type(list) = 'ARRAY' AND call_seq NOT IN (FROM misshapen)) THEN 'ok'
        ELSE 'bad_arguments' END AS status
    FROM addressed
),
items AS (
    SELECT call_seq, item_ord, called_at, tool, fields[1] AS name,
        CASE WHEN tool = 'create_entities' THEN fields[2] END AS entity_type,
        json_extract_string(within, '$[*]') AS contents,
        CASE WHEN tool LIKE '%relations' THEN fields[2] END AS to_name,
        fields[3] AS relation_type
    FROM elements WHERE call_seq IN (SELECT call_seq FROM calls WHERE status = 'ok')
)
