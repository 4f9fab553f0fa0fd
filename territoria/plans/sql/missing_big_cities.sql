-- Required big-city codes absent from the territory hierarchy.
SELECT r.codgeo FROM (VALUES ('75056'), ('13055'), ('69123')) AS r(codgeo)
WHERE r.codgeo NOT IN (SELECT code FROM communes WHERE type = 'commune-actuelle')
