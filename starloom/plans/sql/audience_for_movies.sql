SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS INT) AS position,
       user_id, score
FROM candidates QUALIFY position <= 50
