SELECT call_seq, item_ord, name, r.entity_type
FROM entity_requests r ANTI JOIN entities USING (name)
