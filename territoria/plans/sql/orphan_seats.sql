-- Seats naming no current commune.
SELECT DISTINCT a.code, a.type, a.chef_lieu
FROM admin_units a
WHERE a.chef_lieu IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM communes c WHERE c.type = 'commune-actuelle' AND c.code = a.chef_lieu)
