-- Commune codes present in the household indicator or in the hierarchy but not
-- both, overseas codes from '975' up left out.
WITH a AS (SELECT DISTINCT codgeo FROM {sql:households} h WHERE niveau_geo = 'commune' AND codgeo IS NOT NULL),
b AS (SELECT DISTINCT CODGEO AS codgeo FROM {sql:territory_hierarchy} t WHERE CODGEO IS NOT NULL)
SELECT codgeo, 'households' AS side FROM a WHERE codgeo NOT IN (SELECT codgeo FROM b) AND codgeo < '975'
UNION ALL
SELECT codgeo, 'hierarchy' AS side FROM b WHERE codgeo NOT IN (SELECT codgeo FROM a) AND codgeo < '975'
