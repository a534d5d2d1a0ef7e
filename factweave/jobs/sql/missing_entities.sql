WITH {{missing_names}}
SELECT tool, name, count(*) AS n_items, count(DISTINCT call_seq) AS n_calls,
    min(call_seq) AS first_call_seq
FROM missing GROUP BY ALL
