WITH lines AS (
  SELECT file_name, line_no, string_split(line, ';') AS f FROM csv_lines WHERE source = 'emploi_bmo'),
cells AS (
  SELECT l.f, h.f AS h FROM lines l JOIN lines h ON l.file_name = h.file_name AND h.line_no = 1 WHERE l.line_no > 1),
survey AS (
  SELECT TRY_CAST(f[list_position(h, 'annee')] AS INTEGER) AS annee,
    nullif(f[list_position(h, 'Code métier BMO')], '') AS job, nullif(f[list_position(h, 'Nom métier BMO')], '') AS job_name,
    nullif(f[list_position(h, 'REG')], '') AS reg, nullif(f[list_position(h, 'NOM_REG')], '') AS reg_name,
    nullif(f[list_position(h, 'Dept')], '') AS dept, nullif(f[list_position(h, 'NomDept')], '') AS dept_name,
    TRY_CAST(f[list_position(h, 'BE24')] AS INTEGER) AS basin,
    list_transform(['met', 'xmet', 'smet'], lambda c: CASE WHEN trim(f[list_position(h, c)]) = '*' THEN 1
      ELSE TRY_CAST(split_part(trim(f[list_position(h, c)]), '.', 1) AS BIGINT) END) AS n
  FROM cells),
members AS (SELECT DISTINCT code_commune_insee AS code, code_bassin_bmo AS basin FROM basin_members),
figures AS (
  SELECT code AS codgeo, 'commune' AS niveau, m.basin AS code_bassin, annee, job, sum(n[1]) AS a, sum(n[2]) AS b, sum(n[3]) AS c
  FROM members m LEFT JOIN survey s ON s.basin = m.basin GROUP BY ALL
  UNION ALL
  SELECT dept, 'departement', NULL, annee, job, sum(n[1]), sum(n[2]), sum(n[3]) FROM survey WHERE dept IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'reg' || reg, 'region', NULL, annee, job, sum(n[1]), sum(n[2]), sum(n[3]) FROM survey WHERE reg IS NOT NULL GROUP BY ALL)
SELECT codgeo, niveau, CAST(code_bassin AS INTEGER) AS code_bassin,
  CASE niveau
    WHEN 'commune' THEN (SELECT min(lib_bassin_bmo) FROM basin_members WHERE code_bassin_bmo = code_bassin)
    WHEN 'departement' THEN (SELECT min(dept_name) FROM survey WHERE dept = codgeo)
    ELSE (SELECT min(reg_name) FROM survey WHERE 'reg' || reg = codgeo) END AS nom_bassin,
  annee, job AS code_metier, (SELECT min(job_name) FROM survey s WHERE s.job = figures.job) AS metier,
  (SELECT min(intitule_fap22) FROM occupations WHERE code_fap341 = figures.job) AS domaine,
  CAST(a AS BIGINT) AS projets, CAST(b AS BIGINT) AS difficiles, CAST(c AS BIGINT) AS saisonniers
FROM figures
