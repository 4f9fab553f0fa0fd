-- Most populous current commune per department, ties to the least code.
SELECT departement, codgeo, nom, population FROM (
  SELECT departement.code AS departement, code AS codgeo, nom, population,
         row_number() OVER (PARTITION BY departement.code ORDER BY population DESC, code) AS rn
  FROM communes
  WHERE type = 'commune-actuelle' AND population IS NOT NULL)
WHERE rn = 1
