SELECT id, row_number() OVER (ORDER BY id) AS serial FROM observations
