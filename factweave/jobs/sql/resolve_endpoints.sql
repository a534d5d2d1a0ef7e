WITH {{stored}}, {{edge_statuses}}
SELECT call_seq, item_ord, from_name, to_name, relation_type, from_found, to_found FROM resolved
