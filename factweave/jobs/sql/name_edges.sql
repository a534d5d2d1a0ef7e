WITH {{stored}}
SELECT id, from_name, to_name, relation_type, created_at FROM edges
