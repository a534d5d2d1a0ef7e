SELECT name, call_seq, item_ord, entity_type FROM entity_requests
QUALIFY row_number() OVER (PARTITION BY name ORDER BY call_seq, item_ord) = 1
