SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating, median(rating) AS median_rating,
       avg(CAST(rating >= 4 AS INT)) AS share_liked
FROM rated LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title
