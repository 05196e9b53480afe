SELECT user_id, movie_id, rating, CASE WHEN bucket < 7 THEN 'train' ELSE 'test' END AS split
FROM bucketed
