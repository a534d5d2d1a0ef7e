WITH {{stored}}
SELECT from_name, to_name, relation_type FROM edges
INTERSECT
SELECT from_name, to_name, relation_type FROM relation_requests WHERE tool = 'create_relations'
