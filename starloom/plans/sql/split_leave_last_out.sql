SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN n < 3 THEN 'train' WHEN place = n THEN 'test'
            WHEN place = n - 1 THEN 'validation' ELSE 'train' END AS split
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id) AS place
    FROM latest
)
