SELECT batch_id, user_id, count(*) AS n_rows,
       count(*) FILTER (coalesce(rating, 0) NOT BETWEEN 0.5 AND 5) AS n_invalid,
       count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_uncatalogued,
       count(DISTINCT movie_id)
           FILTER (movie_id NOT IN (SELECT movie_id FROM movie_factors)) AS n_without_features,
       count(DISTINCT movie_id) FILTER (before) AS n_rated_before,
       user_id IN (SELECT user_id FROM ratings) AS id_in_use
FROM profiles
LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS before FROM ratings) USING (user_id, movie_id)
GROUP BY batch_id, user_id
