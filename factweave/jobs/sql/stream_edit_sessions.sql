WITH {{calls}},
edits AS (
    SELECT DISTINCT name, call_seq, called_at, tool FROM items WHERE tool LIKE '%observations'
),
gaps AS (
    SELECT *, called_at - INTERVAL 30 MINUTE
        > lag(called_at) OVER (PARTITION BY name ORDER BY called_at) AS after_pause
    FROM edits
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY name ORDER BY called_at) AS burst
    FROM gaps
)
SELECT name, min(called_at) AS started_at, max(called_at) AS ended_at,
    count(*) FILTER (tool = 'add_observations') AS n_adds,
    count(*) FILTER (tool = 'delete_observations') AS n_deletes
FROM numbered GROUP BY name, burst
