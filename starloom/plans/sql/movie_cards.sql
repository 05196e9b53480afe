SELECT movie_id, rtrim(regexp_replace(title, '\(\d{4}\) *$', ''), ' ') AS name,
       TRY_CAST(regexp_extract(title, '\((\d{4})\) *$', 1) AS INT) AS release_year,
       coalesce((SELECT list(genre ORDER BY genre) FROM movie_genres g WHERE g.movie_id = m.movie_id), []) AS genres,
       imdb_id, tmdb_id,
       (SELECT count(*) FROM rated r WHERE r.movie_id = m.movie_id) AS n_ratings,
       (SELECT avg(rating) FROM rated r WHERE r.movie_id = m.movie_id) AS mean_rating,
       (SELECT count(DISTINCT user_id) FROM tags t WHERE t.movie_id = m.movie_id) AS n_taggers
FROM movies m LEFT JOIN links USING (movie_id)
