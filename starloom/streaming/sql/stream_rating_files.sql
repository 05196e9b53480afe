SELECT user_id, movie_id, rating, rated_at, min(file_id) AS first_file_id
FROM good_rating_lines GROUP BY ALL
