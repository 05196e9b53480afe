SELECT movie_id,
       (SELECT count(*) FROM ratings t WHERE t.movie_id = ids.movie_id) AS n_ratings,
       (SELECT count(*) FROM tags t WHERE t.movie_id = ids.movie_id) AS n_tags,
       (SELECT count(*) FROM profiles t WHERE t.movie_id = ids.movie_id) AS n_profile_rows,
       movie_id IN (SELECT movie_id FROM movies) AS in_catalogue,
       movie_id IN (SELECT movie_id FROM links) AS has_link,
       movie_id IN (SELECT movie_id FROM movie_factors) AS has_features,
       movie_id IN (SELECT movie_id FROM listable) AS recommendable
FROM (
    SELECT movie_id FROM seen UNION SELECT movie_id FROM tags UNION SELECT movie_id FROM movies
    UNION SELECT movie_id FROM links UNION SELECT movie_id FROM movie_factors
) ids
