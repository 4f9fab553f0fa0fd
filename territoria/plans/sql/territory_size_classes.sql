-- Population band of each current commune (upper edges exclusive).
SELECT code AS codgeo, nom AS libgeo,
       CASE WHEN population IS NULL THEN NULL
            WHEN population < 100 THEN 'Moins de 100'
            WHEN population < 200 THEN 'Entre 100 et 200'
            WHEN population < 350 THEN 'Entre 200 et 350'
            WHEN population < 500 THEN 'Entre 350 et 500'
            WHEN population < 750 THEN 'Entre 500 et 750'
            WHEN population < 1000 THEN 'Entre 750 et 1000'
            WHEN population < 2000 THEN 'Entre 1000 et 2000'
            WHEN population < 5000 THEN 'Entre 2000 et 5000'
            WHEN population < 10000 THEN 'Entre 5000 et 10000'
            WHEN population < 50000 THEN 'Entre 10000 et 50000'
            WHEN population < 100000 THEN 'Entre 50000 et 100000'
            ELSE 'Supérieur à 100000' END AS tranche_de_population,
       population
FROM communes
WHERE type = 'commune-actuelle'
