SELECT user_id, position, movie_id, title, score FROM top_fifty JOIN movies USING (movie_id)
