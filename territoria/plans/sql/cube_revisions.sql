WITH {current_cube},
loads AS (
  SELECT source, geo, time_period, dims, value, created_at, max(id) AS id FROM typed GROUP BY ALL),
steps AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before FROM loads
  WINDOW w AS (PARTITION BY source, geo, time_period, dims ORDER BY created_at, id))
SELECT source, geo, time_period, dims, arg_min_null(value, n) AS first_value, arg_max_null(value, n) AS last_value,
  count(*) FILTER (n > 1 AND value IS DISTINCT FROM before) AS n_changes,
  max(created_at) FILTER (n > 1 AND value IS DISTINCT FROM before) AS last_changed
FROM steps GROUP BY source, geo, time_period, dims
HAVING count(*) FILTER (n > 1 AND value IS DISTINCT FROM before) > 0
