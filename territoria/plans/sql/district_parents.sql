-- Each municipal district with its parent city's code and postcodes.
SELECT d.code, d.nom, p.parent_code, d.codes_postaux AS postcodes
FROM communes d
LEFT JOIN (SELECT nom AS city, min(code) AS parent_code FROM communes
           WHERE type = 'commune-actuelle' AND nom IN ('Paris', 'Lyon', 'Marseille') GROUP BY nom) p
  ON starts_with(d.nom, p.city || ' ')
WHERE d.type = 'arrondissement-municipal'
