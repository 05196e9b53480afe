WITH trials(trial, damping) AS (VALUES (0, 0), (1, 2), (2, 5), (3, 10), (4, 25)),
centred AS (
    SELECT *, rating - (SELECT avg(rating) FROM bucketed WHERE bucket < 6) AS residual FROM bucketed, trials
),
movie_offsets AS (
    SELECT trial, movie_id, sum(residual) / (count(*) + any_value(damping)) AS movie_offset
    FROM centred WHERE bucket < 6 GROUP BY trial, movie_id
),
user_offsets AS (
    SELECT trial, user_id, sum(residual - movie_offset) / (count(*) + any_value(damping)) AS user_offset
    FROM centred JOIN movie_offsets USING (trial, movie_id) WHERE bucket < 6 GROUP BY trial, user_id
),
misses AS (
    SELECT trial, bucket, (residual - coalesce(movie_offset, 0) - coalesce(user_offset, 0)) ** 2 AS squared
    FROM centred LEFT JOIN movie_offsets USING (trial, movie_id) LEFT JOIN user_offsets USING (trial, user_id)
),
errors AS (
    SELECT trial, damping, sqrt(avg(squared) FILTER (bucket IN (6, 7))) AS validation_rmse,
           sqrt(avg(squared) FILTER (bucket >= 8)) AS rmse
    FROM trials LEFT JOIN misses USING (trial) GROUP BY trial, damping
)
SELECT trial, damping, validation_rmse,
       validation_rmse IS NOT NULL AND row_number() OVER (ORDER BY validation_rmse, trial) = 1 AS is_best,
       CASE WHEN is_best THEN rmse END AS test_rmse
FROM errors
