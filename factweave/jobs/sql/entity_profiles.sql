WITH {{stored}}
SELECT name, entity_type,
    (SELECT count(*) FROM facts WHERE entity_id = e.id) AS n_facts,
    (SELECT coalesce(sum(length(content)), 0)::BIGINT FROM facts WHERE entity_id = e.id) AS n_chars,
    (SELECT count(*) FROM edges WHERE src = e.id) AS n_out,
    (SELECT count(*) FROM edges WHERE dst = e.id) AS n_in,
    (SELECT count(*) FROM neighbors WHERE src = e.id) AS n_neighbors,
    greatest(
        created_at, updated_at,
        (SELECT max(created_at) FROM facts WHERE entity_id = e.id),
        (SELECT max(created_at) FROM edges WHERE src = e.id),
        (SELECT max(created_at) FROM edges WHERE dst = e.id)
    ) AS last_change
FROM entities e
