WITH {{stored}}, {{edge_statuses}}
SELECT * EXCLUDE (called_at) FROM statuses
