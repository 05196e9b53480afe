WITH judged AS (
    SELECT *, CASE WHEN (rating BETWEEN 0.5 AND 5) IS NOT TRUE THEN 'invalid'
                   WHEN ring_id IS NULL THEN 'admitted' ELSE 'quarantined' END AS verdict
    FROM unscreened_ratings LEFT JOIN ring_members USING (user_id)
),
newest AS (
    SELECT * FROM (
        FROM rated UNION ALL SELECT user_id, movie_id, rating, rated_at FROM judged WHERE verdict = 'admitted'
    )
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)
SELECT j.*, verdict = 'admitted' AND j.rating = n.rating AND j.rated_at IS NOT DISTINCT FROM n.rated_at AS is_current
FROM judged j LEFT JOIN newest n USING (user_id, movie_id)
