WITH {{stored}}, {{saved_queries}}, {{texts}}, {{lexemes}}, {{matches}},
frequencies AS (
    SELECT text_id, lexeme, count(*) AS f,
        count(*) OVER (PARTITION BY lexeme) AS n, sum(count(*)) OVER (PARTITION BY text_id) AS size,
        (SELECT count(*) FROM facts) AS n_facts, sum(count(*)) OVER () AS total_size
    FROM lexemes WHERE field = 'observation' GROUP BY text_id, lexeme
),
scores AS (
    SELECT query_id, text_id AS fact_id, name, sum(
        ln(1 + (n_facts - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (total_size / n_facts)))
    ) AS score
    FROM fulltext_matches JOIN query_lexemes USING (query_id)
    JOIN frequencies USING (text_id, lexeme)
    WHERE field = 'observation' GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, fact_id)::INT AS rank,
    fact_id, name, score
FROM scores QUALIFY rank <= 10
