WITH {{stored}}, {{default_query}}, {{texts}}, {{lexemes}}
SELECT lexeme, field, text_id, name FROM postings WHERE field <> 'query'
