WITH {{calls}},
turns AS (SELECT DISTINCT name, call_seq, tool FROM items WHERE tool LIKE '%entities'),
absent AS (
    SELECT i.call_seq, arg_min(i.name, item_ord) AS missing_name
    FROM items i ASOF LEFT JOIN turns t ON i.name = t.name AND i.call_seq > t.call_seq
    WHERE i.tool = 'add_observations'
        AND NOT coalesce(t.tool = 'create_entities', i.name IN (SELECT name FROM entities))
    GROUP BY ALL
)
SELECT call_seq, if(missing_name IS NULL, c.status, 'entity_not_found') AS status,
    CASE WHEN c.status = 'unknown_method' THEN -32601
        WHEN c.status NOT IN ('ok', 'handshake') OR missing_name IS NOT NULL THEN -32603
    END AS error_code,
    tool, missing_name
FROM calls c LEFT JOIN absent USING (call_seq)
