WITH merged AS (
    SELECT * FROM (
        SELECT user_id, movie_id, rating, rated_at FROM latest
        UNION ALL
        SELECT user_id, movie_id, rating, rated_at FROM good_rating_lines
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)
SELECT m.*,
       CASE WHEN l.rating IS NULL THEN 'inserted'
            WHEN l.rating <> m.rating OR l.rated_at IS DISTINCT FROM m.rated_at THEN 'updated'
            ELSE 'kept' END AS change
FROM merged m LEFT JOIN latest l USING (user_id, movie_id)
