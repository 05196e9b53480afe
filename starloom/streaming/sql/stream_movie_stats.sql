SELECT movie_id, count(*) AS n_users, avg(rating) AS mean_rating, count(*) FILTER (rating >= 4) AS n_liked
FROM latest GROUP BY movie_id
