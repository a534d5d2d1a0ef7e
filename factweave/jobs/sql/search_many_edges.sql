WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}, {{matches}}
SELECT s.query_id, from_name, to_name, relation_type
FROM edges JOIN hits s ON s.id = src SEMI JOIN hits t ON t.id = dst AND t.query_id = s.query_id
