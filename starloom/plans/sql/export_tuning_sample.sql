SELECT 1 + row_number() OVER (ORDER BY user_id, movie_id) AS line_no, user_id, movie_id, rating, rated_at
FROM latest
WHERE user_id IN (SELECT user_id FROM latest GROUP BY user_id HAVING count(*) >= 20)
  AND CAST('0x' || md5('0:' || user_id)[:8] AS BIGINT) % 10 = 0
