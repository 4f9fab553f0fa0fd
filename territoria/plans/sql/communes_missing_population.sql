-- Communes of any type without a population.
SELECT code, nom, type FROM communes WHERE population IS NULL
