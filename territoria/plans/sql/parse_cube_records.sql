-- Every raw cube record typed, repeats kept.
WITH {current_cube}
SELECT id, source,
       nullif(split_part(geo, '-', 1), '') AS vintage,
       nullif(level, '') AS level,
       nullif(code, '') AS code,
       time_period, dims, value_text,
       CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value,
       created_at
FROM typed
