WITH {{stored}}, {{offered_facts}}, {{added_facts}}, {{deleted_facts}},
remaining AS (
    FROM (SELECT name, content FROM facts UNION ALL SELECT entity_name, content FROM added)
    ANTI JOIN deleted USING (name, content)
),
texts AS MATERIALIZED (
    SELECT field, row_number() OVER () AS text_id, name, content AS text FROM (
        SELECT 'before' AS field, name, content FROM facts
        UNION ALL SELECT 'after', * FROM remaining
    )
), {{lexemes}}
SELECT lexeme, name,
    count(*) FILTER (field = 'before') AS n_before, count(*) FILTER (field = 'after') AS n_after
FROM postings GROUP BY ALL HAVING n_before <> n_after
