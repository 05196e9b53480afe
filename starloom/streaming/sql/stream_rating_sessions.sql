WITH gaps AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM gaps
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
