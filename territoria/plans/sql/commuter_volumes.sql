-- Workers staying in and leaving their commune, all transport modes.
WITH {current_cube}
SELECT code AS codgeo, TRY_CAST(time_period AS INTEGER) AS year,
       max(value) FILTER (WHERE json_extract_string(dimj, '$.WORK_AREA') = '10') AS stay,
       max(value) FILTER (WHERE json_extract_string(dimj, '$.WORK_AREA') = '20_30') AS leave
FROM cur
WHERE source = 'deplacement_domicile_travail' AND level = 'COM' AND json_extract_string(dimj, '$.TRANS') = '_T'
GROUP BY code, time_period
