WITH bare AS (SELECT *, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS text FROM rating_lines)
SELECT file_id, line_no, line FROM bare
WHERE line IS NOT NULL
  AND text IS DISTINCT FROM (SELECT text FROM bare ORDER BY file_id, line_no LIMIT 1)
