WITH {{stored}}, {{named}}
SELECT id, from_name, to_name, relation_type FROM edges
WHERE src IN (FROM opened) AND dst IN (FROM opened)
