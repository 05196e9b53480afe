-- Terms shared by the statements of expected results.
WITH
rated AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5),
rated_profiles AS (SELECT * FROM profiles WHERE rating BETWEEN 0.5 AND 5),
timed AS (
    SELECT *, DATE '1970-01-01' + CAST(rated_at // 86400 AS INT) AS day
    FROM rated WHERE rated_at BETWEEN 1 AND 4000000000
),
bucketed AS (
    SELECT *, CAST('0x' || md5('0:' || user_id || ':' || movie_id)[:8] AS BIGINT) % 10 AS bucket
    FROM rated
),
three_way AS (
    SELECT user_id, movie_id, rating, 'ratings' AS source,
           CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'validation' ELSE 'test' END AS split
    FROM bucketed
    UNION ALL
    SELECT user_id, movie_id, rating, 'profiles', 'train' FROM rated_profiles
),
latest AS (
    SELECT * FROM bucketed
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
),
damped AS (
    SELECT movie_id, count(*) AS n_users,
           (sum(rating) + 25 * (SELECT avg(rating) FROM latest)) / (count(*) + 25) AS score
    FROM latest GROUP BY movie_id
),
scored AS (
    SELECT r.*, list_dot_product(u.features, m.features) AS score
    FROM bucketed r JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
),
movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
),
listable AS (SELECT * FROM movies JOIN movie_factors USING (movie_id)),
seen AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM profiles),
candidates AS (
    SELECT * FROM (
        SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
        FROM user_factors u, listable m
    ) ANTI JOIN seen USING (user_id, movie_id)
),
top_fifty AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INT) AS position
    FROM candidates QUALIFY position <= 50
),
good_rating_lines AS (
    SELECT * FROM (
        SELECT file_id, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
               CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS rated_at
        FROM (
            SELECT *, CASE WHEN regexp_full_match(line, '\d{1,18},\d{1,18},\d+(\.\d+)?,\d{1,18}\r?')
                           THEN string_split(rtrim(line, chr(13)), ',') END AS f
            FROM rating_lines WHERE line_no > 1
        )
    ) WHERE rating BETWEEN 0.5 AND 5
),
good_movie_lines AS (
    SELECT file_id, line_no, CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genres
    FROM (
        SELECT *, [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN [found.id, found.title, found.genres]
        ] AS f
        FROM (
            SELECT *, regexp_extract(
                line,
                '^(\d{1,18}|"\d{1,18}"),("(?:[^"]|"")*"|[^",\r\n]*),("(?:[^"]|"")*"|[^",\r\n]*)\r?$',
                ['id', 'title', 'genres']) AS found
            FROM movie_lines WHERE line_no > 1
        )
    ) WHERE f[1] IS NOT NULL
),
last_movie_lines AS (
    SELECT movie_id, title, genres, count(*) OVER (PARTITION BY movie_id) AS n_lines
    FROM good_movie_lines
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id DESC, line_no DESC) = 1
),
ring_members AS (
    WITH RECURSIVE
    waiting AS (
        SELECT DISTINCT * FROM unscreened_ratings
        WHERE rating BETWEEN 0.5 AND 5 AND rated_at BETWEEN 1 AND 4000000000
    ),
    linked AS MATERIALIZED (
        SELECT a.user_id, b.user_id AS other FROM waiting a JOIN waiting b USING (movie_id, rating)
        WHERE a.user_id <> b.user_id AND abs(a.rated_at - b.rated_at) <= 3600
        GROUP BY ALL HAVING count(DISTINCT movie_id) >= 5
    ),
    reached AS (
        SELECT user_id, user_id AS start FROM linked
        UNION SELECT other, start FROM reached JOIN linked USING (user_id) WHERE start < other
    )
    SELECT user_id, min(start) AS ring_id, count(*) OVER (PARTITION BY min(start)) AS ring_size
    FROM reached GROUP BY user_id
)
