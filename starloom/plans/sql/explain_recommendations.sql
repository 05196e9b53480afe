WITH directed AS (SELECT movie_id, features FROM listable WHERE list_dot_product(features, features) > 0),
liked AS (SELECT DISTINCT user_id, movie_id AS because_movie_id FROM three_way WHERE rating >= 4),
reasons AS (
    SELECT user_id, t.movie_id, because_movie_id, list_cosine_similarity(a.features, b.features) AS similarity
    FROM top_fifty t JOIN liked USING (user_id)
    JOIN directed a ON a.movie_id = t.movie_id JOIN directed b ON b.movie_id = because_movie_id
    WHERE position <= 10
    QUALIFY row_number() OVER (
        PARTITION BY user_id, t.movie_id ORDER BY round(similarity, 9) DESC, because_movie_id) = 1
)
SELECT user_id, position, movie_id, because_movie_id, similarity
FROM top_fifty LEFT JOIN reasons USING (user_id, movie_id) WHERE position <= 10
