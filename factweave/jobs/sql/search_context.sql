WITH {{stored}}, {{default_query}}, {{texts}}, {{lexemes}}, {{matches}},
touched AS (SELECT dst AS id, count(*) AS n FROM neighbors JOIN hits ON id = src GROUP BY dst),
recent AS (
    SELECT entity_id AS id, list(content ORDER BY pos) AS contents FROM facts GROUP BY entity_id
)
SELECT name, entity_type, if(hits.id IS NULL, 1, 0) AS hops, coalesce(n, 0) AS n_hit_neighbors,
    coalesce(contents[greatest(1, len(contents) - 4):], []) AS recent_facts
FROM entities e
LEFT JOIN hits ON hits.id = e.id
LEFT JOIN touched ON touched.id = e.id
LEFT JOIN recent ON recent.id = e.id
WHERE hits.id IS NOT NULL OR n IS NOT NULL
