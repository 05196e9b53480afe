SELECT movie_id, count(DISTINCT ring_id) AS n_rings, count(ring_id) AS n_ring_votes,
       count(*) - count(ring_id) AS n_other_votes, avg(rating) FILTER (ring_id IS NOT NULL) AS ring_mean,
       avg(rating) FILTER (ring_id IS NULL) AS other_mean, avg(rating) - other_mean AS shift
FROM (
    SELECT * FROM unscreened_ratings WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
) LEFT JOIN ring_members USING (user_id)
GROUP BY movie_id HAVING n_rings > 0
