SELECT kind, id, CAST(generate_subscripts(features, 1) - 1 AS INT) AS dim, unnest(features) AS value
FROM (
    SELECT 'user' AS kind, user_id AS id, features FROM user_factors
    UNION ALL
    SELECT 'movie', movie_id, features FROM movie_factors
)
