-- 2022 population of each commune from the area cube, integer part.
WITH {current_cube}
SELECT code AS codgeo, max(CAST(trunc(value) AS BIGINT)) AS population_totale, 2022 AS year
FROM cur
WHERE source = 'population_superficie' AND level = 'COM' AND time_period = '2022'
  AND json_extract_string(dimj, '$.OCS') = '_T' AND json_extract_string(dimj, '$.RP_MEASURE') = 'POP'
GROUP BY code
