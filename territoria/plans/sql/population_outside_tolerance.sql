-- Communes whose reference population is outside 90-110 % of the cube's 2022 population.
WITH {current_cube},
actual AS (
  SELECT code AS codgeo, max(CAST(trunc(value) AS BIGINT)) AS actual
  FROM cur
  WHERE source = 'population_superficie' AND level = 'COM' AND time_period = '2022'
    AND json_extract_string(dimj, '$.OCS') = '_T' AND json_extract_string(dimj, '$.RP_MEASURE') = 'POP'
  GROUP BY code),
expected AS (
  SELECT code AS codgeo, CAST(population AS BIGINT) AS expected FROM communes WHERE type = 'commune-actuelle')
SELECT e.codgeo, e.expected, a.actual, e.expected / a.actual AS ratio
FROM expected e JOIN actual a USING (codgeo)
WHERE e.expected IS NOT NULL AND a.actual > 0
  AND (e.expected / a.actual < 0.9 OR e.expected / a.actual > 1.1)
