WITH {{stored}}, {{default_query}}, {{texts}}, {{lexemes}}, {{matches}}
SELECT id, name, entity_type FROM entities JOIN hits USING (id)
