SELECT n.movie_id, n.title, n.genres,
       CASE WHEN o.movie_id IS NULL THEN 'inserted'
            WHEN n.title IS DISTINCT FROM o.title OR n.genres IS DISTINCT FROM o.genres THEN 'updated'
            ELSE 'kept' END AS change
FROM last_movie_lines n LEFT JOIN movies o ON n.movie_id = o.movie_id
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN last_movie_lines USING (movie_id)
