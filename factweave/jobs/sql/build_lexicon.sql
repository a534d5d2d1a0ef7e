WITH {{stored}}, {{default_query}}, {{texts}}, {{lexemes}}
SELECT token, lexeme, count(*) AS n_occurrences FROM lexemes WHERE field <> 'query' GROUP BY ALL
