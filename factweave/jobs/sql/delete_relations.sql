WITH {{stored}}
SELECT id, from_name, to_name, relation_type, created_at
FROM edges ANTI JOIN (FROM relation_requests WHERE tool = 'delete_relations')
USING (from_name, to_name, relation_type)
