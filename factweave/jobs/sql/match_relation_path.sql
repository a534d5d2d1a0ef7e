WITH {{stored}}
SELECT a.from_name, b.to_name, count(DISTINCT a.dst) AS n_paths,
    arg_min(a.to_name, a.dst) AS via_name
FROM edges a JOIN edges b ON a.dst = b.src
WHERE a.relation_type = 'works_at' AND b.relation_type = 'located_in' GROUP BY ALL
