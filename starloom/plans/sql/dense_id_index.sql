SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INT) AS dense_id,
       count(*) AS n_rows
FROM (
    SELECT 'user' AS kind, user_id AS id FROM three_way UNION ALL SELECT 'movie', movie_id FROM three_way
)
GROUP BY kind, id
