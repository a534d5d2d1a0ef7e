WITH {{stored}}, {{default_query}}, {{texts}}, {{lexemes}}, {{matches}},
chosen AS (SELECT id FROM hits)
{{chosen_rows}}
