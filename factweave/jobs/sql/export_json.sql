WITH {{stored}}, chosen AS (SELECT id FROM entities)
{{chosen_rows}}
