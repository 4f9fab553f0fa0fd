-- Counts of nine facility types: every current commune at the latest period of
-- the services records, departments and regions at every period they have.
WITH {current_cube},
svc AS (
  SELECT level, code, time_period, json_extract_string(dimj, '$.FACILITY_TYPE') AS t, value
  FROM cur WHERE source = 'services'),
latest AS (SELECT max(time_period) AS y FROM svc),
per AS (
  SELECT level, code, time_period,
         max(CASE WHEN t = 'A122' THEN value END) AS a122, max(CASE WHEN t = 'A128' THEN value END) AS a128,
         max(CASE WHEN t = 'A203' THEN value END) AS a203, max(CASE WHEN t = 'A206' THEN value END) AS a206,
         max(CASE WHEN t = 'A208' THEN value END) AS a208, max(CASE WHEN t = 'A304' THEN value END) AS a304,
         max(CASE WHEN t = 'A501' THEN value END) AS a501, max(CASE WHEN t = 'A503' THEN value END) AS a503,
         max(CASE WHEN t = 'A504' THEN value END) AS a504
  FROM svc WHERE level IN ('COM', 'DEP', 'REG') GROUP BY level, code, time_period),
com AS (
  SELECT DISTINCT c.code AS codgeo FROM communes c WHERE c.type = 'commune-actuelle'),
rows AS (
  SELECT com.codgeo, 'commune' AS niveau, CAST((SELECT y FROM latest) AS INTEGER) AS year,
         p.a122, p.a128, p.a203, p.a206, p.a208, p.a304, p.a501, p.a503, p.a504
  FROM com LEFT JOIN per p ON p.level = 'COM' AND p.code = com.codgeo AND p.time_period = (SELECT y FROM latest)
  UNION ALL
  SELECT CASE WHEN level = 'REG' THEN 'reg' || code ELSE code END,
         CASE WHEN level = 'REG' THEN 'region' ELSE 'departement' END,
         CAST(time_period AS INTEGER), a122, a128, a203, a206, a208, a304, a501, a503, a504
  FROM per WHERE level IN ('DEP', 'REG'))
SELECT codgeo, niveau, year,
       coalesce(a122, 0.0) AS a122, coalesce(a128, 0.0) AS a128, coalesce(a203, 0.0) AS a203,
       coalesce(a206, 0.0) AS a206, coalesce(a208, 0.0) AS a208, coalesce(a304, 0.0) AS a304,
       coalesce(a501, 0.0) AS a501, coalesce(a503, 0.0) AS a503, coalesce(a504, 0.0) AS a504
FROM rows
