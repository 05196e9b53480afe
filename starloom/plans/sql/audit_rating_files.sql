WITH bare AS (SELECT *, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS text FROM rating_lines),
classed AS (
    SELECT file_id, line_no, string_split(text, ',') AS f,
           CASE WHEN coalesce(text, '') = '' THEN 'blank'
                WHEN text = 'userId,movieId,rating,timestamp' THEN 'header'
                WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(text, '\d{1,18},\d{1,18},\d+(\.\d+)?,\d{1,18}') THEN 'bad_value'
                WHEN TRY_CAST(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'off_scale'
                ELSE 'valid' END AS class,
           [TRY_CAST(f[1] AS BIGINT), TRY_CAST(f[2] AS BIGINT)] AS pair
    FROM bare
),
ordered AS (SELECT *, lag(pair) OVER (PARTITION BY file_id, class ORDER BY line_no) AS previous FROM classed)
SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'header') AS n_header,
       count(*) FILTER (class = 'field_count') AS n_field_count,
       count(*) FILTER (class = 'bad_value') AS n_bad_value,
       count(*) FILTER (class = 'off_scale') AS n_off_scale,
       count(*) FILTER (class = 'valid') AS n_valid,
       bool_or(line_no = 1 AND class = 'header') AS has_header,
       count(*) FILTER (class = 'valid' AND pair < previous) AS n_unsorted
FROM ordered GROUP BY file_id
