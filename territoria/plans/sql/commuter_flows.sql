-- Home-to-work flows for 2022 summed by origin code, origin label and destination
-- label, city districts folded into their city at both ends, self-flows dropped.
WITH lines AS (
  SELECT file_name, loaded_at, line_no, line FROM csv_lines WHERE source = 'flux_domicile_travail'),
hdr AS (
  SELECT file_name, string_split(lower(line), ';') AS h FROM lines WHERE line_no = 1),
cells AS (
  SELECT l.file_name, l.loaded_at, string_split(l.line, ';') AS f, hdr.h
  FROM lines l JOIN hdr USING (file_name) WHERE l.line_no > 1),
rows AS (
  SELECT file_name, loaded_at,
         nullif(f[list_position(h, 'codgeo')], '') AS codgeo,
         nullif(f[list_position(h, 'libgeo')], '') AS libgeo,
         nullif(f[list_position(h, 'dclt')], '') AS dclt,
         nullif(f[list_position(h, 'l_dclt')], '') AS l_dclt,
         trim(f[list_position(h, 'nbflux_c22_actocc15p')]) AS flux_t
  FROM cells),
latest_file AS (
  SELECT codgeo, file_name FROM (
    SELECT codgeo, file_name, row_number() OVER (PARTITION BY codgeo ORDER BY loaded_at DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT codgeo, file_name, loaded_at FROM rows)) WHERE rn = 1),
kept AS (
  SELECT r.* FROM rows r JOIN latest_file l ON r.codgeo IS NOT DISTINCT FROM l.codgeo AND r.file_name = l.file_name),
folded AS (
  SELECT
    coalesce(CASE WHEN libgeo = 'Paris' OR starts_with(libgeo, 'Paris ') THEN '75056'
                  WHEN libgeo = 'Lyon' OR starts_with(libgeo, 'Lyon ') THEN '69123'
                  WHEN libgeo = 'Marseille' OR starts_with(libgeo, 'Marseille ') THEN '13055' END, codgeo) AS codgeo,
    CASE WHEN libgeo = 'Paris' OR starts_with(libgeo, 'Paris ') THEN 'Paris'
         WHEN libgeo = 'Lyon' OR starts_with(libgeo, 'Lyon ') THEN 'Lyon'
         WHEN libgeo = 'Marseille' OR starts_with(libgeo, 'Marseille ') THEN 'Marseille' ELSE libgeo END AS libgeo,
    coalesce(CASE WHEN l_dclt = 'Paris' OR starts_with(l_dclt, 'Paris ') THEN '75056'
                  WHEN l_dclt = 'Lyon' OR starts_with(l_dclt, 'Lyon ') THEN '69123'
                  WHEN l_dclt = 'Marseille' OR starts_with(l_dclt, 'Marseille ') THEN '13055' END, dclt) AS dclt,
    CASE WHEN l_dclt = 'Paris' OR starts_with(l_dclt, 'Paris ') THEN 'Paris'
         WHEN l_dclt = 'Lyon' OR starts_with(l_dclt, 'Lyon ') THEN 'Lyon'
         WHEN l_dclt = 'Marseille' OR starts_with(l_dclt, 'Marseille ') THEN 'Marseille' ELSE l_dclt END AS l_dclt,
    CASE WHEN regexp_full_match(flux_t, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(flux_t, ',', '.') AS DOUBLE) END AS flux
  FROM kept)
SELECT codgeo, libgeo, l_dclt, sum(flux) AS flux, CAST(2022 AS INTEGER) AS year
FROM folded
WHERE codgeo IS DISTINCT FROM dclt
GROUP BY codgeo, libgeo, l_dclt
