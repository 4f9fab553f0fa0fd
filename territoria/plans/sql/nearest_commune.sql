-- Brute force: every located centre against every current commune with coordinates.
WITH c AS (
  SELECT id,
         CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$') THEN TRY_CAST(replace(trim(latitude), ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$') THEN TRY_CAST(replace(trim(longitude), ',', '.') AS DOUBLE) END AS lon
  FROM centres),
k AS (SELECT code, centre_lat, centre_lon FROM communes
      WHERE type = 'commune-actuelle' AND centre_lat IS NOT NULL AND centre_lon IS NOT NULL),
d AS (
  SELECT c.id, k.code,
         round(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(k.centre_lat - c.lat) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(k.centre_lat)) * pow(sin(radians(k.centre_lon - c.lon) / 2), 2)))), 6) AS dist
  FROM c CROSS JOIN k WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL)
SELECT id, code AS codgeo, dist AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, code) = 1
