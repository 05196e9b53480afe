WITH fit AS (SELECT count(*) AS n_fit, avg(rating) AS mean_rating FROM three_way WHERE split <> 'test')
SELECT * FROM fit, (
    SELECT count(*) AS n_test, sqrt(avg((rating - mean_rating) ** 2)) AS baseline_rmse
    FROM three_way, fit WHERE split = 'test'
)
