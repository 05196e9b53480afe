SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INT) AS position,
       movie_id, title, n_users, score
FROM damped JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id)
QUALIFY position <= 50
