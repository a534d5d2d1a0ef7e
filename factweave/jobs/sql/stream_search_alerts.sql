WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}, {{matches}}
SELECT DISTINCT query_id, text_id AS fact_id, name, created_at
FROM matches JOIN observations ON id = text_id WHERE field = 'observation'
