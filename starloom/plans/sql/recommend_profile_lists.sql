SELECT batch_id, user_id,
       CAST(row_number() OVER (PARTITION BY batch_id, user_id ORDER BY score DESC, movie_id) AS INT) AS position,
       movie_id, score, lpad(CAST(position AS VARCHAR), 2, ' ') || ': ' || coalesce(title, '') AS line
FROM (
    SELECT batch_id, user_id, movie_id, title, list_dot_product(u.features, m.features) AS score
    FROM (SELECT DISTINCT batch_id, user_id FROM profiles) JOIN user_factors u USING (user_id), listable m
) ANTI JOIN profiles USING (batch_id, movie_id)
QUALIFY position <= 50
