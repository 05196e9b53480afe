SELECT user_id, position, movie_id, title, score,
       lpad(CAST(position AS VARCHAR), 2, ' ') || ': ' || coalesce(title, '') AS line
FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INT) AS position
    FROM candidates
    WHERE user_id = (SELECT max(user_id) FROM profiles SEMI JOIN user_factors USING (user_id))
) JOIN movies USING (movie_id)
WHERE position <= 50
