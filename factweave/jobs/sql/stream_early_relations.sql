WITH {{calls}},
births AS (
    SELECT name, min(call_seq) AS birth_seq, arg_min(called_at, call_seq) AS born_at
    FROM items ANTI JOIN entities USING (name) WHERE tool = 'create_entities' GROUP BY ALL
),
ends AS (
    SELECT call_seq, called_at, unnest(list_distinct([i.name, to_name])) AS name
    FROM items i WHERE tool = 'create_relations'
)
SELECT call_seq, name, birth_seq, date_diff('microsecond', called_at, born_at) AS wait_micros,
    count(*) AS n_items
FROM ends JOIN births USING (name)
WHERE birth_seq > call_seq AND born_at BETWEEN called_at AND called_at + INTERVAL 60 MINUTE
GROUP BY ALL
