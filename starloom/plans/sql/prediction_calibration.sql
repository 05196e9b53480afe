SELECT least(5, greatest(0.5, floor(score * 2 + 0.5) / 2)) AS predicted_stars, count(*) AS n_rows,
       avg(score) AS mean_score, avg(rating) AS mean_rating, avg(CAST(rating >= 4 AS INT)) AS share_liked,
       count(*) FILTER (score < 0.5 OR score > 5) AS n_off_scale
FROM scored GROUP BY 1
