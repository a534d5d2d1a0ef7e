WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}, {{matches}}
SELECT query_id, field, text_id, name FROM fulltext_matches
