SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag) AS INT) AS position,
       tag, count(*) AS n_users
FROM (SELECT DISTINCT movie_id, user_id, nfc_normalize(lower(trim(tag, ' '))) AS tag FROM tags)
WHERE tag <> '' GROUP BY movie_id, tag
QUALIFY position <= 5
