-- Population in 2022 by sex and age band, and the over-15 population by
-- occupational class, for territories having both female age rows and class rows.
WITH {current_cube},
cells AS (
  SELECT CASE WHEN level = 'REG' THEN 'reg' || code ELSE code END AS codgeo, source,
         json_extract_string(dimj, '$.SEX') AS sex, json_extract_string(dimj, '$.AGE') AS age,
         json_extract_string(dimj, '$.PCS') AS pcs, value
  FROM cur
  WHERE time_period = '2022' AND level IN ('COM', 'DEP', 'REG')
    AND source IN ('population_by_age_gender', 'population_categorie_socio_pro')),
ages AS (
  SELECT codgeo,
         sum(CASE WHEN sex = '_T' AND age = '_T' THEN value END) AS POP,
         sum(CASE WHEN sex = 'F' AND age = '_T' THEN value END) AS POPF,
         sum(CASE WHEN sex = 'F' AND age = 'Y_LT15' THEN value END) AS F0015,
         sum(CASE WHEN sex = 'F' AND age = 'Y15T24' THEN value END) AS F1524,
         sum(CASE WHEN sex = 'F' AND age = 'Y25T39' THEN value END) AS F2539,
         sum(CASE WHEN sex = 'F' AND age = 'Y40T54' THEN value END) AS F4054,
         sum(CASE WHEN sex = 'F' AND age = 'Y55T64' THEN value END) AS F5564,
         sum(CASE WHEN sex = 'F' AND age = 'Y65T79' THEN value END) AS F6579,
         sum(CASE WHEN sex = 'F' AND age = 'Y_GE80' THEN value END) AS F80P,
         sum(CASE WHEN sex = 'M' AND age = '_T' THEN value END) AS POPH,
         sum(CASE WHEN sex = 'M' AND age = 'Y_LT15' THEN value END) AS H0015,
         sum(CASE WHEN sex = 'M' AND age = 'Y15T24' THEN value END) AS H1524,
         sum(CASE WHEN sex = 'M' AND age = 'Y25T39' THEN value END) AS H2539,
         sum(CASE WHEN sex = 'M' AND age = 'Y40T54' THEN value END) AS H4054,
         sum(CASE WHEN sex = 'M' AND age = 'Y55T64' THEN value END) AS H5564,
         sum(CASE WHEN sex = 'M' AND age = 'Y65T79' THEN value END) AS H6579,
         sum(CASE WHEN sex = 'M' AND age = 'Y_GE80' THEN value END) AS H80P,
         count(CASE WHEN sex = 'F' THEN 1 END) AS n_female
  FROM cells
  WHERE source = 'population_by_age_gender' AND (age IS NULL OR age NOT IN ('Y_LT20', 'Y20T64', 'Y_GE65'))
  GROUP BY codgeo),
classes AS (
  SELECT codgeo,
         sum(CASE WHEN pcs = '_T' THEN value END) AS POP15P,
         sum(CASE WHEN pcs = '1' THEN value END) AS C1,
         sum(CASE WHEN pcs = '2' THEN value END) AS C2,
         sum(CASE WHEN pcs = '3' THEN value END) AS C3,
         sum(CASE WHEN pcs = '4' THEN value END) AS C4,
         sum(CASE WHEN pcs = '5' THEN value END) AS C5,
         sum(CASE WHEN pcs = '6' THEN value END) AS C6,
         sum(CASE WHEN pcs = '7' THEN value END) AS C7,
         sum(CASE WHEN pcs = '9' THEN value END) AS C9
  FROM cells WHERE source = 'population_categorie_socio_pro' GROUP BY codgeo)
SELECT codgeo, CAST(2022 AS INTEGER) AS year, POP, POPF, F0015, F1524, F2539, F4054, F5564, F6579, F80P, POPH, H0015, H1524, H2539, H4054, H5564, H6579, H80P, POP15P, C1, C2, C3, C4, C5, C6, C7, C9
FROM ages JOIN classes USING (codgeo)
WHERE n_female > 0
