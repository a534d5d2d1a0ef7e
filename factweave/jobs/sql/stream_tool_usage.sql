WITH {{calls}}
SELECT date_trunc('hour', called_at) AS hour_start, tool, count(*) AS n_calls,
    coalesce(sum(json_array_length(list)), 0)::BIGINT AS n_items,
    count(*) FILTER (logged_at > called_at + INTERVAL 10 MINUTE) AS n_late
FROM calls WHERE status = 'ok' GROUP BY ALL
