SELECT day, count(*) AS n_rows, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse,
       avg(error) AS mean_error
FROM (
    SELECT day, list_dot_product(u.features, m.features) - rating AS error
    FROM timed LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
GROUP BY day
