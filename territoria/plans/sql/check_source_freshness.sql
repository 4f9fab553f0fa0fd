-- Sources whose latest load is older than a year before 2026-01-01.
WITH loads AS (
  SELECT 'landing_pages' AS origin, source, fetched_at AS t FROM landing_pages WHERE success
  UNION ALL SELECT 'csv_lines', source, loaded_at FROM csv_lines
  UNION ALL SELECT 'cube_records', source, created_at FROM cube_records)
SELECT origin, source, max(t) AS last_loaded FROM loads GROUP BY origin, source
HAVING max(t) < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 365 DAY
