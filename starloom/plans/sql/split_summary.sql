SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       count(*) FILTER (
           user_id NOT IN (SELECT user_id FROM three_way WHERE split = 'train')
           OR movie_id NOT IN (SELECT movie_id FROM three_way WHERE split = 'train')
       ) AS n_unscorable
FROM three_way GROUP BY split
