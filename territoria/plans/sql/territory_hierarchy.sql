-- Current communes with their department, region and name.
SELECT code AS CODGEO, region.code AS CODREG, departement.code AS CODDEP, nom AS LIBGEO
FROM communes
WHERE type = 'commune-actuelle'
