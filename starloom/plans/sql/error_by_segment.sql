WITH bands(least_rows, most_rows, band) AS (
    VALUES (1, 9, '1-9'), (10, 99, '10-99'), (100, 999, '100-999'), (1000, 1e18, '1000+')
),
users AS (
    SELECT user_id, band AS u FROM (SELECT user_id, count(*) AS n FROM rated GROUP BY user_id)
    JOIN bands ON n BETWEEN least_rows AND most_rows
),
titles AS (
    SELECT movie_id, band AS m FROM (SELECT movie_id, count(*) AS n FROM rated GROUP BY movie_id)
    JOIN bands ON n BETWEEN least_rows AND most_rows
)
SELECT coalesce(u, 'all') AS user_band, coalesce(m, 'all') AS movie_band, count(*) AS n_scored,
       sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae,
       avg(score - rating) AS mean_error
FROM scored JOIN users USING (user_id) JOIN titles USING (movie_id)
GROUP BY CUBE (u, m) HAVING count(*) > 0
