-- Basin memberships whose commune code is unknown to the commune reference.
SELECT b.code_commune_insee, b.code_bassin_bmo, b.dep
FROM basin_members b
WHERE b.code_commune_insee IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM communes c WHERE c.code = b.code_commune_insee)
