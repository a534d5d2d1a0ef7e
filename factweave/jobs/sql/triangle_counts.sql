WITH {{stored}},
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS id
    FROM neighbors a JOIN neighbors b ON b.src = a.dst
    JOIN neighbors c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst
),
counted AS (
    SELECT name, (SELECT count(*) FROM neighbors WHERE src = e.id) AS n_neighbors,
        (SELECT count(*) FROM corners c WHERE c.id = e.id) AS n_triangles
    FROM entities e
)
SELECT *, if(n_neighbors < 2, 0, n_triangles / (n_neighbors * (n_neighbors - 1) / 2)) AS clustering
FROM counted
