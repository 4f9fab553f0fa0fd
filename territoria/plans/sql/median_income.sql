-- Supplied 2021 median income, latest file per code.
WITH f AS (SELECT file_name, loaded_at, line_no, string_split(line, ';') AS fields FROM csv_lines WHERE source = 'salaire_median'),
h AS (SELECT file_name, list_transform(fields, lambda x: lower(trim(x))) AS header FROM f WHERE line_no = 1),
r AS (SELECT f.file_name, f.loaded_at,
             nullif(f.fields[list_position(h.header, 'codgeo')], '') AS codgeo,
             nullif(f.fields[list_position(h.header, 'libgeo')], '') AS libgeo,
             nullif(f.fields[list_position(h.header, 'q221')], '') AS q221
      FROM f JOIN h USING (file_name) WHERE f.line_no > 1)
SELECT codgeo, libgeo, TRY_CAST(split_part(q221, '.', 1) AS BIGINT) AS q221, 2021 AS year
FROM r
QUALIFY rank() OVER (PARTITION BY codgeo ORDER BY loaded_at DESC, file_name DESC) = 1
