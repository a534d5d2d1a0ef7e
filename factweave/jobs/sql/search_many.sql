WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}, {{matches}}
SELECT query_id, name, entity_type,
    bool_or(is_substring) AS by_substring, bool_or(NOT is_substring) AS by_fulltext
FROM matches JOIN entities USING (name) GROUP BY ALL
