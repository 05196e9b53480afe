SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_movies, 0) AS density
FROM ratings
