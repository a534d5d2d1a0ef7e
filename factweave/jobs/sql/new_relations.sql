WITH {{stored}}
SELECT call_seq, item_ord, from_name, to_name, relation_type
FROM relation_requests ANTI JOIN edges USING (from_name, to_name, relation_type)
WHERE tool = 'create_relations'
