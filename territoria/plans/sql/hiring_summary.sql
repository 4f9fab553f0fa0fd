-- Hiring survey: basin sums copied to every member commune, and department and
-- region sums of the survey rows.
WITH lines AS (
  SELECT file_name, line_no, line FROM csv_lines WHERE source = 'emploi_bmo'),
hdr AS (
  SELECT file_name, string_split(lower(line), ';') AS h FROM lines WHERE line_no = 1),
cells AS (
  SELECT string_split(l.line, ';') AS f, hdr.h FROM lines l JOIN hdr USING (file_name) WHERE l.line_no > 1),
raw AS (
  SELECT TRY_CAST(f[list_position(h, 'annee')] AS INTEGER) AS annee,
         nullif(f[list_position(h, 'reg')], '') AS reg,
         nullif(f[list_position(h, 'dept')], '') AS dept,
         TRY_CAST(f[list_position(h, 'be24')] AS INTEGER) AS code_bassin,
         trim(f[list_position(h, 'met')]) AS met_t,
         trim(f[list_position(h, 'xmet')]) AS xmet_t,
         trim(f[list_position(h, 'smet')]) AS smet_t
  FROM cells),
survey AS (
  SELECT annee, reg, dept, code_bassin,
         CASE WHEN met_t = '*' THEN 1 WHEN regexp_full_match(met_t, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(split_part(met_t, '.', 1) AS BIGINT) END AS met,
         CASE WHEN xmet_t = '*' THEN 1 WHEN regexp_full_match(xmet_t, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(split_part(xmet_t, '.', 1) AS BIGINT) END AS xmet,
         CASE WHEN smet_t = '*' THEN 1 WHEN regexp_full_match(smet_t, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(split_part(smet_t, '.', 1) AS BIGINT) END AS smet
  FROM raw),
basin AS (
  SELECT code_bassin, annee, sum(met) AS projets, sum(xmet) AS x, sum(smet) AS s FROM survey GROUP BY code_bassin, annee),
members AS (
  SELECT DISTINCT code_commune_insee AS codgeo, code_bassin_bmo AS code_bassin FROM basin_members),
levels AS (
  SELECT m.codgeo, 'commune' AS niveau, m.code_bassin, b.annee, b.projets, b.x, b.s
  FROM members m LEFT JOIN basin b ON m.code_bassin = b.code_bassin
  UNION ALL
  SELECT dept, 'departement', NULL, annee, sum(met), sum(xmet), sum(smet) FROM survey WHERE dept IS NOT NULL GROUP BY dept, annee
  UNION ALL
  SELECT 'reg' || reg, 'region', NULL, annee, sum(met), sum(xmet), sum(smet) FROM survey WHERE reg IS NOT NULL GROUP BY reg, annee)
SELECT codgeo, niveau, CAST(code_bassin AS INTEGER) AS code_bassin, annee, CAST(projets AS BIGINT) AS projets,
       CASE WHEN projets <> 0 THEN round(100.0 * x / projets, 1) END AS pct_difficiles,
       CASE WHEN projets <> 0 THEN round(100.0 * s / projets, 1) END AS pct_saisonniers
FROM levels
