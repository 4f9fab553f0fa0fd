-- One label per trimmed leaning code: the least label, trimmed.
SELECT trim(code_nuance) AS code_nuance, trim(min(libelle)) AS libelle
FROM leanings
WHERE trim(code_nuance) NOT IN ('', 'code_nuance')
GROUP BY trim(code_nuance)
