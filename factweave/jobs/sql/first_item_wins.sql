WITH {{offered_facts}}
FROM offered QUALIFY rank() OVER (PARTITION BY entity_name, content ORDER BY call_seq, item_ord) = 1
