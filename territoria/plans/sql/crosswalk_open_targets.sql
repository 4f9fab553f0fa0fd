-- Code changes whose target never appears as a source code.
SELECT DISTINCT x.ancien_code, x.code_courant, x.annee
FROM code_changes x
WHERE x.code_courant IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_changes y WHERE y.ancien_code = x.code_courant)
