WITH {{stored}}, {{deleted_facts}}
SELECT id, name, content, created_at FROM facts ANTI JOIN deleted USING (name, content)
