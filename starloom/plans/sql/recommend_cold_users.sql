SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INT) AS position,
       movie_id, title, score
FROM (
    SELECT * FROM (SELECT DISTINCT user_id FROM seen ANTI JOIN user_factors USING (user_id)),
                  (SELECT * FROM damped JOIN movies USING (movie_id))
) ANTI JOIN seen USING (user_id, movie_id)
QUALIFY position <= 10
