WITH {{stored}}, {{edge_statuses}}
SELECT from_name, to_name, relation_type, created_at,
    0::BIGINT AS batch, 0::BIGINT AS call_seq, 0::BIGINT AS item_ord
FROM edges
UNION ALL
SELECT from_name, to_name, relation_type, called_at, 1, call_seq, item_ord
FROM statuses WHERE status = 'created'
