SELECT * FROM (
    SELECT file_id AS batch_id, line_no, CAST(f[1] AS BIGINT) AS user_id,
           CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line, '\d{1,18},\d{1,18},\d+(\.\d+)?\r?')
                       THEN string_split(rtrim(line, chr(13)), ',') END AS f
        FROM profile_lines WHERE line_no > 1
    )
) WHERE rating BETWEEN 0.5 AND 5
