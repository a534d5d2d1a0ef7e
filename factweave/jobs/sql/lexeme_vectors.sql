WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}
SELECT field, text_id,
    coalesce(list(lexeme ORDER BY lexeme) FILTER (lexeme IS NOT NULL), []) AS lexemes
FROM texts LEFT JOIN postings USING (field, text_id) WHERE field <> 'type' GROUP BY ALL
