WITH dated AS (
    SELECT *, coalesce(
        TRY_CAST(regexp_extract(title, '\((\d{4})\) *$', 1) AS INT) // 10 * 10 || 's', 'unknown') AS decade
    FROM rated JOIN movies USING (movie_id)
),
placed AS (
    SELECT dated.*, coalesce(genre, 'unknown') AS genre FROM dated LEFT JOIN movie_genres USING (movie_id)
    UNION ALL
    SELECT *, NULL FROM dated
)
SELECT genre, decade, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM placed GROUP BY genre, ROLLUP (decade)
