WITH RECURSIVE answer AS (
  SELECT url,
    min(attempt) FILTER (http_status BETWEEN 200 AND 399) AS good,
    max(attempt) AS tries,
    any_value(content) FILTER (http_status BETWEEN 200 AND 399) AS body
  FROM (SELECT *, min(CASE WHEN http_status BETWEEN 200 AND 399 THEN attempt END) OVER (PARTITION BY url) AS g FROM recorded_responses WHERE attempt <= 3)
  WHERE g IS NULL OR attempt <= g
  GROUP BY url
),
parsed AS (
  SELECT url, coalesce(good, tries) AS attempts, good IS NOT NULL AS fetched,
    good IS NOT NULL AND coalesce(json_valid(body), false) AS ok,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM answer
),
start AS (
  SELECT *,
    CASE
      WHEN kind = 'linked' AND contains(url, '?') THEN []::VARCHAR[]
      WHEN kind = 'linked' AND len(list_filter(params, lambda p: starts_with(p, 'page='))) = 0 THEN list_append(params, 'page=1')
      ELSE params
    END AS args
  FROM source_requests
),
chain AS (
  SELECT request_id, [url || CASE WHEN len(args) = 0 THEN '' WHEN contains(url, '?') THEN '&' ELSE '?' END || array_to_string(args, '&')] AS seen
  FROM start WHERE kind = 'linked'
  UNION ALL
  SELECT request_id, list_append(seen, doc ->> '$.paging.next')
  FROM chain JOIN parsed ON url = seen[-1]
  WHERE ok AND coalesce(doc ->> '$.paging.isLast', 'false') <> 'true' AND (doc ->> '$.paging.next') IS NOT NULL
    AND NOT list_contains(seen, doc ->> '$.paging.next')
),
longest AS (SELECT request_id, arg_max(seen, len(seen)) AS seen FROM chain GROUP BY request_id),
ranges AS (
  SELECT s.request_id, s.url || CASE WHEN contains(s.url, '?') THEN '&' ELSE '?' END
    || array_to_string(list_concat(s.params, ['limit=' || page_size, 'offset=' || o]), '&') AS url
  FROM start s
  LEFT JOIN parsed f ON f.ok AND f.url = s.url || CASE WHEN contains(s.url, '?') THEN '&' ELSE '?' END
    || array_to_string(list_concat(s.params, ['limit=' || page_size, 'offset=0']), '&'),
  unnest(range(0, greatest(coalesce((f.doc ->> '$.total_count')::BIGINT, 1), 1), page_size)) AS r(o)
  WHERE s.kind = 'offset'
),
wanted AS (
  SELECT request_id, url || CASE WHEN len(args) = 0 THEN '' WHEN contains(url, '?') THEN '&' ELSE '?' END || array_to_string(args, '&') AS url, true AS whole
  FROM start WHERE kind = 'file'
  UNION ALL
  SELECT request_id, unnest(seen), NOT EXISTS (
    FROM parsed WHERE url = seen[-1] AND ok AND coalesce(doc ->> '$.paging.isLast', 'false') <> 'true' AND (doc ->> '$.paging.next') IS NOT NULL)
  FROM longest
  UNION ALL
  SELECT request_id, url, true FROM ranges
)
SELECT request_id, any_value(domain) AS domain, any_value(source) AS source, any_value(kind) AS kind, count(*) AS pages,
  count(*) FILTER (NOT good) AS failures, sum(tries)::BIGINT AS attempts, count(*) FILTER (NOT good) = 0 AND bool_and(whole) AS complete
FROM (
  SELECT s.request_id, s.domain, s.source, s.kind, coalesce(CASE WHEN s.kind = 'file' THEN fetched ELSE ok END, false) AS good, coalesce(attempts, 0) AS tries, whole
  FROM wanted w JOIN source_requests s USING (request_id) LEFT JOIN parsed p ON p.url = w.url
)
GROUP BY request_id
