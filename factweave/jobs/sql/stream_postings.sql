WITH {{stored}}, {{default_query}}, {{texts}}, {{lexemes}}
SELECT lexeme, count(*) AS n_facts, count(DISTINCT name) AS n_entities, max(created_at) AS last_seen
FROM postings JOIN observations ON id = text_id WHERE field = 'observation' GROUP BY ALL
