-- Communes with more than one distinct mayor (surname, given name) across the officials files.
WITH lines AS (
  SELECT file_name, line_no, line FROM csv_lines WHERE source = 'elus'),
hdr AS (
  SELECT file_name, string_split(lower(line), ';') AS h FROM lines WHERE line_no = 1),
cells AS (
  SELECT string_split(l.line, ';') AS f, hdr.h FROM lines l JOIN hdr USING (file_name) WHERE l.line_no > 1),
mayors AS (
  SELECT DISTINCT
         nullif(f[list_position(h, 'com_code')], '') AS com_code,
         nullif(f[list_position(h, 'nom_de_l_elu')], '') AS nom,
         nullif(f[list_position(h, 'prenom_de_l_elu')], '') AS prenom
  FROM cells
  WHERE nullif(f[list_position(h, 'libelle_de_la_fonction')], '') = 'Maire'
    AND nullif(f[list_position(h, 'com_code')], '') IS NOT NULL)
SELECT com_code, count(*) AS n_mayors FROM mayors GROUP BY com_code HAVING count(*) > 1
