SELECT period_start,
       CAST(row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, movie_id) AS INT) AS position,
       movie_id, count(*) AS n_users
FROM (
    SELECT DISTINCT user_id, movie_id,
           DATE '1970-01-01' + CAST(7 * (rated_at // 604800 - weeks_back) AS INT) AS period_start
    FROM timed, range(4) AS t(weeks_back)
)
GROUP BY period_start, movie_id
QUALIFY position <= 10
