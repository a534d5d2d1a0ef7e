WITH ids AS (SELECT id FROM entities)
FROM (VALUES
    ('duplicate_name', (SELECT count(*) - count(DISTINCT name) FROM entities)),
    ('duplicate_triple', (
        SELECT count(*) - count(DISTINCT (from_entity_id, to_entity_id, relation_type))
        FROM relations WHERE from_entity_id IS NOT NULL AND to_entity_id IS NOT NULL)),
    ('null_required', (SELECT count(*) FROM entities WHERE name IS NULL OR entity_type IS NULL)
        + (SELECT count(*) FROM observations WHERE content IS NULL)
        + (SELECT count(*) FROM relations WHERE relation_type IS NULL)),
    ('null_reference', (SELECT count(*) FROM observations WHERE entity_id IS NULL)
        + (SELECT count(*) FROM relations WHERE from_entity_id IS NULL OR to_entity_id IS NULL)),
    ('orphan_fact', (SELECT count(entity_id) FROM observations WHERE entity_id NOT IN (FROM ids))),
    ('dangling_edge', (
        SELECT count(*) FROM relations
        WHERE (from_entity_id IS NOT NULL AND from_entity_id NOT IN (FROM ids))
            OR (to_entity_id IS NOT NULL AND to_entity_id NOT IN (FROM ids)))),
    ('repeated_fact', (
        SELECT count(*) - count(DISTINCT (entity_id, content))
        FROM observations WHERE entity_id IS NOT NULL)),
    ('undated', (SELECT count(*) FROM entities WHERE created_at IS NULL)
        + (SELECT count(*) FROM observations WHERE created_at IS NULL)
        + (SELECT count(*) FROM relations WHERE created_at IS NULL))
) audit (rule, violations)
