WITH {{stored}},
listed AS (SELECT DISTINCT call_seq, name FROM name_requests WHERE tool = 'open_nodes')
SELECT call_seq, 'entity' AS kind, name, entity_type AS value, '' AS target,
    (SELECT count(*) FROM facts WHERE entity_id = e.id) AS n_facts
FROM listed JOIN entities e USING (name)
UNION ALL
SELECT s.call_seq, 'relation', from_name, relation_type, to_name, 0
FROM edges
JOIN listed s ON s.name = from_name
JOIN listed t ON t.name = to_name AND t.call_seq = s.call_seq
