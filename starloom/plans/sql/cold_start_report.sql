SELECT CASE WHEN rated_at BETWEEN 1 AND 4000000000
            THEN CAST(date_trunc('month', DATE '1970-01-01' + CAST(rated_at // 86400 AS INT)) AS DATE)
       END AS month,
       count(*) AS n_rows, count(*) FILTER (u AND m) AS n_scored,
       count(*) FILTER (NOT u AND m) AS n_cold_user, count(*) FILTER (u AND NOT m) AS n_cold_movie,
       count(*) FILTER (NOT u AND NOT m) AS n_cold_both, n_scored / n_rows AS coverage,
       count(DISTINCT user_id) FILTER (NOT u) AS n_unknown_users
FROM (
    SELECT *, user_id IN (SELECT user_id FROM user_factors) AS u,
           movie_id IN (SELECT movie_id FROM movie_factors) AS m
    FROM rated
)
GROUP BY 1
