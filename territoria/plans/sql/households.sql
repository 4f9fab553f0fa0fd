-- Households and mean occupants per commune, department and region (2021),
-- from the commune rows of the household census CSV files.
WITH lines AS (
    SELECT file_name, loaded_at, line_no, line FROM csv_lines WHERE source = 'menages'
),
hdr AS (
    SELECT file_name, string_split(lower(line), ';') AS h FROM lines WHERE line_no = 1
),
cells AS (
    SELECT l.file_name, l.loaded_at, string_split(l.line, ';') AS f, hdr.h
    FROM lines l JOIN hdr USING (file_name)
    WHERE l.line_no > 1
),
typed AS (
    SELECT
        file_name,
        loaded_at,
        nullif(f[list_position(h, 'nivgeo')], '') AS nivgeo,
        nullif(f[list_position(h, 'codgeo')], '') AS codgeo,
        trim(f[list_position(h, 'nperc')]) AS nperc_text,
        trim(f[list_position(h, 'nb')]) AS nb_text
    FROM cells
),
com AS (
    SELECT
        file_name, loaded_at, codgeo,
        CASE WHEN regexp_full_match(nperc_text, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(replace(nperc_text, ',', '.') AS DOUBLE) END AS nperc,
        CASE WHEN regexp_full_match(nb_text, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(replace(nb_text, ',', '.') AS DOUBLE) END AS nb
    FROM typed
    WHERE nivgeo = 'COM'
),
latest_file AS (
    SELECT codgeo, file_name FROM (
        SELECT codgeo, file_name,
               row_number() OVER (PARTITION BY codgeo ORDER BY loaded_at DESC, file_name DESC) AS rn
        FROM (SELECT DISTINCT codgeo, file_name, loaded_at FROM com)
    ) WHERE rn = 1
),
kept AS (
    SELECT c.* FROM com c JOIN latest_file l
      ON c.codgeo IS NOT DISTINCT FROM l.codgeo AND c.file_name = l.file_name
),
crosswalk AS (
    SELECT ancien_code, code_courant FROM (
        SELECT ancien_code, code_courant,
               row_number() OVER (PARTITION BY ancien_code ORDER BY annee DESC, code_courant ASC) AS rn
        FROM (SELECT DISTINCT annee, ancien_code, code_courant FROM code_changes)
    ) WHERE rn = 1
),
remapped AS (
    SELECT coalesce(x.code_courant, k.codgeo) AS codgeo, k.nperc, k.nb
    FROM kept k LEFT JOIN crosswalk x ON k.codgeo = x.ancien_code
),
facts AS (
    SELECT r.*, c.departement.code AS dep, c.region.code AS reg
    FROM remapped r LEFT JOIN communes c ON r.codgeo = c.code
),
levels AS (
    SELECT codgeo, 'commune' AS niveau_geo, sum(nb) AS s, sum(nperc * nb) AS w FROM facts GROUP BY codgeo
    UNION ALL
    SELECT dep, 'departement', sum(nb), sum(nperc * nb) FROM facts WHERE dep IS NOT NULL GROUP BY dep
    UNION ALL
    SELECT 'reg' || reg, 'region', sum(nb), sum(nperc * nb) FROM facts WHERE reg IS NOT NULL GROUP BY reg
)
SELECT codgeo, CAST(2021 AS INTEGER) AS year, s AS nb_menages,
       CASE WHEN s <> 0 THEN w / s END AS nb_occ_moyen, niveau_geo
FROM levels
