-- Mayors and council presidents with the leaning of the matching municipal
-- candidate (least label over several matches), 'Non connu' without one.
WITH labels AS {sql:leaning_labels},
el_lines AS (
  SELECT file_name, line_no, line FROM csv_lines WHERE source = 'elus'),
el_hdr AS (
  SELECT file_name, string_split(lower(line), ';') AS h FROM el_lines WHERE line_no = 1),
el AS (
  SELECT string_split(l.line, ';') AS f, el_hdr.h FROM el_lines l JOIN el_hdr USING (file_name) WHERE l.line_no > 1),
elus AS (
  SELECT nullif(f[list_position(h, 'nom_de_l_elu')], '') AS nom,
         nullif(f[list_position(h, 'prenom_de_l_elu')], '') AS prenom,
         nullif(f[list_position(h, 'libelle_de_la_fonction')], '') AS fonction,
         nullif(f[list_position(h, 'com_code')], '') AS com_code,
         nullif(f[list_position(h, 'dep_code')], '') AS dep_code,
         nullif(f[list_position(h, 'reg_code')], '') AS reg_code
  FROM el),
leaders AS (
  SELECT DISTINCT
         CASE fonction WHEN 'Maire' THEN com_code WHEN 'Président du conseil départemental' THEN dep_code ELSE 'reg' || reg_code END AS codgeo,
         CASE fonction WHEN 'Maire' THEN 'commune' WHEN 'Président du conseil départemental' THEN 'departement' ELSE 'region' END AS niveau,
         nom, prenom, fonction
  FROM elus
  WHERE fonction IN ('Maire', 'Président du conseil départemental', 'Président du conseil régional')),
c_lines AS (
  SELECT file_name, line_no, line FROM csv_lines WHERE source = 'candidats_municipales'),
c_hdr AS (
  SELECT file_name, string_split(lower(line), ';') AS h FROM c_lines WHERE line_no = 1),
c AS (
  SELECT string_split(l.line, ';') AS f, c_hdr.h FROM c_lines l JOIN c_hdr USING (file_name) WHERE l.line_no > 1),
cands AS (
  SELECT DISTINCT
         nullif(f[list_position(h, 'nom')], '') AS cnom,
         nullif(f[list_position(h, 'prenom')], '') AS cprenom,
         CASE WHEN length(nullif(f[list_position(h, 'code_officiel_commune')], '')) > 5
              THEN substr(f[list_position(h, 'code_officiel_commune')], 1, 2) || substr(f[list_position(h, 'code_officiel_commune')], 4)
              ELSE nullif(f[list_position(h, 'code_officiel_commune')], '') END AS ccode,
         nullif(f[list_position(h, 'code_nuance')], '') AS cnuance
  FROM c),
labelled AS (
  SELECT cands.*, labels.libelle AS label FROM cands LEFT JOIN labels ON cands.cnuance = labels.code_nuance)
SELECT l.codgeo, l.niveau, l.nom, l.prenom, l.fonction, coalesce(min(x.label), 'Non connu') AS nuance
FROM leaders l
LEFT JOIN labelled x ON l.niveau = 'commune' AND l.nom = x.cnom AND l.prenom = x.cprenom AND l.codgeo = x.ccode
GROUP BY l.codgeo, l.niveau, l.nom, l.prenom, l.fonction
