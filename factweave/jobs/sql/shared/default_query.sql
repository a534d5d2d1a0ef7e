searches AS (SELECT 0::BIGINT AS query_id, 'ferry' AS query)
