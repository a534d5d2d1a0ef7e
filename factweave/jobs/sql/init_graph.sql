SELECT phase, table_name, if(phase = 'created', 0, n_rows) AS n_rows
FROM (
    SELECT *, unnest(['created', 'loaded', 'restarted']) AS phase FROM (
        SELECT 'entities' AS table_name, count(*) AS n_rows FROM entities
        UNION ALL SELECT 'observations', count(*) FROM observations
        UNION ALL SELECT 'relations', count(*) FROM relations
    )
)
