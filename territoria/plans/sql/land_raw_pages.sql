-- One successful fetch per (source, run, page): latest fetch, then greatest page id.
SELECT domain, source, run_id, page, page_id, fetched_at, content FROM (
  SELECT *, row_number() OVER (PARTITION BY source, run_id, page ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM landing_pages WHERE success AND content IS NOT NULL)
WHERE rn = 1
