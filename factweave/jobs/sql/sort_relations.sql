WITH {{stored}}
SELECT from_name, to_name, relation_type FROM edges ORDER BY ALL
