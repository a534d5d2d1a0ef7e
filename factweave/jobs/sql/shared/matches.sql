query_lexemes AS (
    SELECT text_id AS query_id, lexeme, count(*) OVER (PARTITION BY text_id) AS n_wanted
    FROM postings WHERE field = 'query'
),
fulltext_matches AS (
    SELECT query_id, field, text_id, entity_id, name
    FROM postings JOIN query_lexemes USING (lexeme) WHERE field <> 'query'
    GROUP BY ALL HAVING count(*) = max(n_wanted)
),
substring_matches AS (
    SELECT query_id, field, text_id, entity_id, name FROM texts JOIN searches
    ON field <> 'query' AND lower(text) LIKE '%' || lower(query) || '%' ESCAPE '\'
),
matches AS (
    FROM (
        SELECT *, true AS is_substring FROM substring_matches
        UNION ALL SELECT *, false FROM fulltext_matches
    )
),
hits AS (SELECT DISTINCT query_id, entity_id AS id FROM matches)
