WITH
delivered AS (
    SELECT 'rating_lines' AS source, *,
           regexp_extract(line, '^\d{1,18},\d{1,18},(\d+(?:\.\d+)?),\d{1,18}\r?$', 1) AS stars
    FROM rating_lines
    UNION ALL
    SELECT 'profile_lines', *, regexp_extract(line, '^\d{1,18},\d{1,18},(\d+(?:\.\d+)?)\r?$', 1)
    FROM profile_lines
),
inputs AS (
    SELECT *, rating IS NULL OR isnan(rating) AS malformed
    FROM (
        SELECT source, file_id AS input_id, line_no, TRY_CAST(stars AS DOUBLE) AS rating, line_no > 1 AS counted
        FROM delivered
        UNION ALL
        SELECT 'profiles', batch_id, line_no, rating, true FROM profiles
        UNION ALL
        SELECT 'ratings', NULL, NULL, rating, true FROM ratings
    )
)
SELECT source, input_id,
       count(*) FILTER (counted) AS n_rows,
       count(*) FILTER (counted AND malformed) AS n_malformed,
       count(*) FILTER (counted AND NOT malformed AND rating NOT BETWEEN 0.5 AND 5) AS n_off_scale,
       min(line_no) FILTER (counted AND malformed) AS first_bad_line_no,
       n_malformed = 0 AS passed
FROM inputs GROUP BY source, input_id
