WITH {{stored}}
SELECT e.from_type, e.relation_type, e.to_type, count(*) AS n_edges,
    count(DISTINCT e.src) AS n_sources, count(DISTINCT e.dst) AS n_targets,
    count(back.id) AS n_mutual
FROM edges e LEFT JOIN (FROM edges WHERE src <> dst) back
ON back.src = e.dst AND back.dst = e.src AND back.relation_type = e.relation_type
GROUP BY ALL
