-- Places per centre type at commune, department and region level, each centre
-- assigned to its nearest commune (brute force over all communes).
WITH near AS {sql:nearest_commune},
facts AS (
  SELECT c.id, upper(trim(c.type)) AS kind,
         CASE WHEN regexp_matches(trim(c.places), '^[+-]?[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(split_part(trim(c.places), '.', 1) AS BIGINT) END AS places
  FROM centres c),
located AS (
  SELECT n.codgeo, m.departement.code AS dep, m.region.code AS reg, f.kind, f.places
  FROM facts f JOIN near n USING (id) LEFT JOIN communes m ON m.code = n.codgeo
  WHERE f.kind IN ('CADA', 'HUDA', 'PRAHDA', 'CPH', 'CAES', 'DISPOSITIF REFUGIES')),
levels AS (
  SELECT codgeo, 'commune' AS niveau, kind, places FROM located
  UNION ALL SELECT dep, 'departement', kind, places FROM located WHERE dep IS NOT NULL
  UNION ALL SELECT 'reg' || reg, 'region', kind, places FROM located WHERE reg IS NOT NULL)
SELECT codgeo, niveau,
       sum(CASE WHEN kind = 'CADA' THEN places END) AS cada,
       sum(CASE WHEN kind = 'HUDA' THEN places END) AS huda,
       sum(CASE WHEN kind = 'PRAHDA' THEN places END) AS prahda,
       sum(CASE WHEN kind = 'CPH' THEN places END) AS cph,
       sum(CASE WHEN kind = 'CAES' THEN places END) AS caes,
       sum(CASE WHEN kind = 'DISPOSITIF REFUGIES' THEN places END) AS disp_refu
FROM levels
WHERE codgeo IS NOT NULL
GROUP BY codgeo, niveau
