WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}, {{matches}}
SELECT query_id, name, bool_or(field = 'name') AS in_name, bool_or(field = 'type') AS in_type,
    count(*) FILTER (field = 'observation') AS n_facts
FROM substring_matches GROUP BY ALL
