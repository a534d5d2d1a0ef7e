WITH texts AS (SELECT 'observation' AS field, id, content AS text FROM observations), {{lexemes}}
FROM observations WHERE id IN (SELECT id FROM postings WHERE lexeme = 'ferri')
