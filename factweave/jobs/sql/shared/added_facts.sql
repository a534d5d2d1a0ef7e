failed_additions AS (
    SELECT call_seq, min(item_ord) AS failed_item FROM additions
    WHERE entity_name IS NULL OR entity_name NOT IN (SELECT name FROM entities)
        OR contents IS NULL OR list_count(contents) < len(contents)
    GROUP BY ALL
),
added AS (
    FROM offered o
    ANTI JOIN failed_additions USING (call_seq)
    ANTI JOIN facts f ON f.name = o.entity_name AND f.content = o.content
    QUALIFY rank() OVER (PARTITION BY entity_name, o.content ORDER BY call_seq, item_ord) = 1
)
