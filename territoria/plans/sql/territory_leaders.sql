WITH leaders AS {sql:elected_leaders},
territories AS (
  SELECT code AS codgeo, 'commune' AS niveau, nom AS territoire FROM communes WHERE type = 'commune-actuelle'
  UNION ALL
  SELECT DISTINCT CASE type WHEN 'region' THEN 'reg' || code ELSE code END, type, intitule FROM admin_units WHERE type IN ('departement', 'region'))
SELECT l.codgeo, l.niveau, t.territoire, l.nom, l.prenom, l.fonction, l.nuance
FROM leaders l LEFT JOIN territories t ON l.codgeo = t.codgeo AND l.niveau = t.niveau
UNION ALL
SELECT codgeo, niveau, territoire, NULL, NULL, NULL, NULL
FROM territories t WHERE NOT EXISTS (FROM leaders l WHERE l.codgeo = t.codgeo AND l.niveau = t.niveau)
