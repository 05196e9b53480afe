SELECT user_id, genre,
       CAST(row_number() OVER (PARTITION BY user_id, genre ORDER BY score DESC, movie_id) AS INT) AS position,
       movie_id, score
FROM candidates JOIN movie_genres USING (movie_id)
QUALIFY position <= 3
