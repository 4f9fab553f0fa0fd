-- Inhabitants per km2 in 2022: POP / (SUP / 100), from integer parts.
WITH {current_cube}, c AS (
  SELECT CASE level WHEN 'COM' THEN 'commune' WHEN 'DEP' THEN 'departement' ELSE 'region' END AS niveau,
         CASE WHEN level = 'REG' THEN 'reg' || code ELSE code END AS codgeo,
         json_extract_string(dimj, '$.RP_MEASURE') AS m, CAST(trunc(value) AS BIGINT) AS v
  FROM cur
  WHERE source = 'population_superficie' AND level IN ('COM', 'DEP', 'REG') AND time_period = '2022'
    AND json_extract_string(dimj, '$.OCS') = '_T'),
a AS (
  SELECT codgeo, niveau, max(v) FILTER (WHERE m = 'POP') AS population, max(v) FILTER (WHERE m = 'SUP') AS superficie_ha
  FROM c WHERE m IN ('POP', 'SUP') GROUP BY codgeo, niveau)
SELECT codgeo, niveau, 2022 AS year, population, superficie_ha,
       CASE WHEN superficie_ha <> 0 THEN CAST(round(population / (superficie_ha / 100.0), 0) AS BIGINT) END AS densite
FROM a
