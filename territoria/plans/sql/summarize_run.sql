-- Per source and run: attempts, failures, pages, last page, completion, failed pages, fetch window.
WITH p AS (
  SELECT source, run_id, page, count(*) AS a, count(*) FILTER (WHERE NOT success) AS f,
         bool_or(success) AS ok, bool_or(success AND is_last) AS last_ok,
         min(fetched_at) AS ff, max(fetched_at) AS lf
  FROM landing_pages GROUP BY source, run_id, page)
SELECT source, run_id, sum(a)::BIGINT AS attempts, sum(f)::BIGINT AS failures, count(*)::BIGINT AS pages,
       max(page) AS last_page, bool_or(last_ok) AS complete,
       coalesce(list_sort(list(page) FILTER (WHERE NOT ok)), []::INTEGER[]) AS failed_pages,
       min(ff) AS first_fetch, max(lf) AS last_fetch
FROM p GROUP BY source, run_id
