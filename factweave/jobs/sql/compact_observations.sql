WITH {{stored}}
SELECT id, name, content, created_at,
    count(*) OVER copies AS n_copies, max(created_at) OVER copies AS last_seen
FROM facts WINDOW copies AS (PARTITION BY entity_id, content)
QUALIFY pos = min(pos) OVER copies
