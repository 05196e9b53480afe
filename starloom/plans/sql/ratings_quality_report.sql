WITH counts AS (
    SELECT count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (rating NOT BETWEEN 0.5 AND 5) AS off_scale,
           count(*) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2)) AS off_step,
           count(*) FILTER (coalesce(rated_at, 0) NOT BETWEEN 1 AND 4000000000) AS bad_time,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS not_in_catalogue,
           count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) AS repeated_row,
           count(DISTINCT (user_id, movie_id, rating, rated_at))
               - count(DISTINCT (user_id, movie_id)) AS rated_again
    FROM ratings
)
SELECT *, n_rows / nullif((SELECT count(*) FROM ratings), 0) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)
