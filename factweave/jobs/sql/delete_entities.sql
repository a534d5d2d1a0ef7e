WITH {{stored}}, {{named}}, chosen AS (SELECT id FROM entities ANTI JOIN doomed USING (id))
{{chosen_rows}}
