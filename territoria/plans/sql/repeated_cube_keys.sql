-- Raw records whose record key occurs more than once.
WITH {current_cube}, k AS (
  SELECT id, source, geo, time_period, dims,
         count(*) OVER (PARTITION BY source, geo, time_period, dims) AS n_rows FROM typed)
SELECT id, source, geo, time_period, dims, n_rows::BIGINT AS n_rows FROM k WHERE n_rows > 1
