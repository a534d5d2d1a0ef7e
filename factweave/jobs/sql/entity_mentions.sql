WITH {{stored}}, {{mentions}}
SELECT name, mentioned_name, count(*) AS n_facts, bool_or(src IS NOT NULL) AS linked
FROM mentions LEFT JOIN neighbors ON src = entity_id AND dst = mentioned_id
WHERE entity_id <> mentioned_id GROUP BY ALL
