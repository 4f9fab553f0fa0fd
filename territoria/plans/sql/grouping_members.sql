-- The grouping register: each member row of the latest file holding that member.
WITH lines AS (
  SELECT file_name, loaded_at, line_no, line FROM csv_lines WHERE source = 'intercommunalites'),
hdr AS (
  SELECT file_name, string_split(lower(line), ';') AS h FROM lines WHERE line_no = 1),
cells AS (
  SELECT l.file_name, l.loaded_at, string_split(l.line, ';') AS f, hdr.h
  FROM lines l JOIN hdr USING (file_name) WHERE l.line_no > 1),
rows AS (
  SELECT file_name, loaded_at,
         nullif(f[list_position(h, 'siren_membre')], '') AS codgeo,
         nullif(f[list_position(h, 'nom_du_groupement')], '') AS nom_du_groupement,
         trim(f[list_position(h, 'nombre_de_membres')]) AS n_t,
         trim(f[list_position(h, 'population_totale')]) AS p_t,
         trim(f[list_position(h, 'population_totale_du_membre_du_groupement')]) AS pm_t
  FROM cells),
latest_file AS (
  SELECT codgeo, file_name FROM (
    SELECT codgeo, file_name, row_number() OVER (PARTITION BY codgeo ORDER BY loaded_at DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT codgeo, file_name, loaded_at FROM rows)) WHERE rn = 1)
SELECT r.codgeo, r.nom_du_groupement,
       CAST(CASE WHEN regexp_full_match(n_t, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(split_part(n_t, '.', 1) AS BIGINT) END AS INTEGER) AS nombre_de_membres,
       CASE WHEN regexp_full_match(p_t, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(split_part(p_t, '.', 1) AS BIGINT) END AS population_totale,
       CASE WHEN regexp_full_match(pm_t, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(split_part(pm_t, '.', 1) AS BIGINT) END AS population_totale_du_membre
FROM rows r JOIN latest_file l ON r.codgeo IS NOT DISTINCT FROM l.codgeo AND r.file_name = l.file_name
