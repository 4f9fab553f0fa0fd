-- Department and region seats with their coordinates as 'lat,lon' text.
WITH seats AS (
  SELECT DISTINCT chef_lieu, type FROM admin_units WHERE type IN ('departement', 'region')),
located AS (
  SELECT c.code, c.nom, c.departement.code AS dep, c.region.code AS reg, s.type,
         coalesce(CAST(c.centre_lat AS VARCHAR), '') || ',' || coalesce(CAST(c.centre_lon AS VARCHAR), '') AS geo_point
  FROM communes c JOIN seats s ON s.chef_lieu = c.code
  WHERE c.type = 'commune-actuelle')
SELECT geo_point, nom AS commune, code AS code_insee,
       CASE WHEN type = 'departement' THEN 'Préfecture' ELSE 'Préfecture de région' END AS service,
       CASE WHEN type = 'departement' THEN dep ELSE '' END AS DEP,
       CASE WHEN type = 'departement' THEN '' ELSE reg END AS REG
FROM located
