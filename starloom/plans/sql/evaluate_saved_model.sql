WITH totals AS (
    SELECT (SELECT count(*) FROM bucketed WHERE bucket >= 8) AS n_rows, count(*) AS n_scored,
           sqrt(avg((score - rating) ** 2)) AS rmse_scored,
           sqrt(sum((score - rating) ** 2) / (SELECT count(*) FROM bucketed WHERE bucket >= 8)) AS rmse_all_rows,
           (SELECT sqrt(avg((rating - (SELECT avg(rating) FROM bucketed WHERE bucket < 8)) ** 2))
            FROM bucketed WHERE bucket >= 8) AS baseline_rmse
    FROM scored WHERE bucket >= 8
)
SELECT *, 100 * (baseline_rmse - rmse_all_rows) / nullif(baseline_rmse, 0) AS improvement_pct,
       100 * (baseline_rmse - rmse_scored) / nullif(baseline_rmse, 0) AS improvement_scored_pct
FROM totals
