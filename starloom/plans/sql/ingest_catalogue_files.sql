SELECT * FROM last_movie_lines
