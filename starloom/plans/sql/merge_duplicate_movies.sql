WITH RECURSIVE
marks AS (
    SELECT * FROM (
        SELECT movie_id, 'title' AS kind, nfc_normalize(lower(trim(title, ' '))) AS mark FROM movies
        UNION ALL
        SELECT movie_id, 'imdb', imdb_id FROM links SEMI JOIN movies USING (movie_id)
        UNION ALL
        SELECT movie_id, 'tmdb', CAST(tmdb_id AS VARCHAR) FROM links SEMI JOIN movies USING (movie_id)
    ) WHERE mark <> ''
),
matches AS (SELECT a.movie_id, b.movie_id AS other FROM marks a JOIN marks b USING (kind, mark)),
reached(movie_id, other) AS (
    SELECT movie_id, movie_id FROM movies
    UNION
    SELECT r.movie_id, m.other FROM reached r JOIN matches m ON r.other = m.movie_id
),
mapping AS (SELECT movie_id, min(other) AS canonical_movie_id, count(*) AS n_members FROM reached GROUP BY 1),
pooled AS (
    SELECT canonical_movie_id, rating FROM rated JOIN mapping USING (movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, canonical_movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)
SELECT movie_id, canonical_movie_id, n_members, count(rating) AS n_users, avg(rating) AS mean_rating
FROM mapping LEFT JOIN pooled USING (canonical_movie_id)
GROUP BY ALL
