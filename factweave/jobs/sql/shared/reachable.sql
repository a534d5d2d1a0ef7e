reachable (src, dst) AS (
    SELECT src, dst FROM edges WHERE relation_type = 'depends_on'
    UNION
    SELECT r.src, e.dst FROM reachable r JOIN edges e ON e.src = r.dst
    WHERE relation_type = 'depends_on'
)
