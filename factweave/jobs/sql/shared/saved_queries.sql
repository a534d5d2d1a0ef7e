searches AS (FROM saved_searches)
