WITH {{stored}}, {{named}}, chosen AS (FROM opened)
{{chosen_rows}}
