WITH favourites AS (
    SELECT user_id, genre AS top_genre FROM rated JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev_rating,
       min(rated_at) FILTER (rated_at BETWEEN 1 AND 4000000000) AS first_rated_at,
       max(rated_at) FILTER (rated_at BETWEEN 1 AND 4000000000) AS last_rated_at, top_genre
FROM rated LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_genre
