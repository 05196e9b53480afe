WITH counted AS (SELECT * FROM good_rating_lines WHERE rated_at BETWEEN 1 AND 4000000000),
marked AS (
    SELECT *, coalesce(
        rated_at < (SELECT max(rated_at) FROM counted e WHERE e.file_id < c.file_id) - 120 * 86400, false) AS late
    FROM counted c
)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(rated_at // 86400 AS INT)) AS DATE) AS month,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg(rating) FILTER (NOT late) AS mean_rating
FROM marked GROUP BY 1
