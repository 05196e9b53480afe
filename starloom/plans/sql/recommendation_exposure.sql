SELECT movie_id, count(position) AS n_lists, count(*) FILTER (position = 1) AS n_first,
       avg(position) AS mean_position,
       (SELECT count(DISTINCT user_id) FROM rated r WHERE r.movie_id = movies.movie_id) AS n_raters
FROM movies LEFT JOIN top_fifty USING (movie_id) GROUP BY movie_id
