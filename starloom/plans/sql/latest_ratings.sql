SELECT user_id, movie_id, rating, rated_at, n_rows
FROM latest
JOIN (SELECT user_id, movie_id, count(*) AS n_rows FROM rated GROUP BY ALL) USING (user_id, movie_id)
