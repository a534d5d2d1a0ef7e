WITH {{stored}}, {{named}}
SELECT name AS entity_name, pos, content, created_at FROM facts WHERE entity_id IN (FROM opened)
