SELECT user_id, movie_id, l.rating AS old_rating, p.rating AS new_rating, batch_id,
       CASE WHEN l.rating IS NULL THEN 'inserted'
            WHEN l.rating <> p.rating THEN 'updated' ELSE 'kept' END AS change
FROM rated_profiles p LEFT JOIN latest l USING (user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY batch_id DESC, line_no DESC) = 1
