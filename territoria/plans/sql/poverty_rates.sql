-- Poverty rates for 2021 at three levels, latest file per code, districts removed.
WITH f AS (SELECT source, file_name, loaded_at, line_no, string_split(line, ';') AS fields FROM csv_lines
           WHERE source IN ('taux_pauvrete_communes', 'taux_pauvrete_departements', 'taux_pauvrete_regions')),
h AS (SELECT file_name, list_transform(fields, lambda x: lower(trim(x))) AS header FROM f WHERE line_no = 1),
r AS (SELECT f.source, f.file_name, f.loaded_at,
             nullif(f.fields[list_position(h.header, 'codgeo')], '') AS codgeo,
             nullif(f.fields[list_position(h.header, 'tp4021')], '') AS a,
             nullif(f.fields[list_position(h.header, 'tp5021')], '') AS b,
             nullif(f.fields[list_position(h.header, 'tp6021')], '') AS c
      FROM f JOIN h USING (file_name) WHERE f.line_no > 1),
l AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY source, codgeo ORDER BY loaded_at DESC, file_name DESC) = 1),
n AS (SELECT CASE source WHEN 'taux_pauvrete_communes' THEN 'commune' WHEN 'taux_pauvrete_departements' THEN 'departement' ELSE 'region' END AS niveau, *
      FROM l)
SELECT DISTINCT CASE WHEN niveau = 'region' THEN 'reg' || codgeo ELSE codgeo END AS codgeo, niveau, 2021 AS year,
       CASE WHEN regexp_matches(a, '^[0-9,]+$') THEN TRY_CAST(replace(a, ',', '.') AS DOUBLE) END AS tp40,
       CASE WHEN regexp_matches(b, '^[0-9,]+$') THEN TRY_CAST(replace(b, ',', '.') AS DOUBLE) END AS tp50,
       CASE WHEN regexp_matches(c, '^[0-9,]+$') THEN TRY_CAST(replace(c, ',', '.') AS DOUBLE) END AS tp60
FROM n
WHERE NOT (niveau = 'commune' AND (starts_with(codgeo, '751') OR starts_with(codgeo, '693') OR starts_with(codgeo, '132')))
