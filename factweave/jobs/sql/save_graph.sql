WITH {{stored}}
SELECT 'entities' AS table_name, count(*) AS n_rows FROM entities
UNION ALL SELECT 'observations', count(*) FROM facts
UNION ALL SELECT 'relations', count(*) FROM edges
