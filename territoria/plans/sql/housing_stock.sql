-- Dwellings by occupancy and type and rooms per main home.
WITH {current_cube}, c AS (
  SELECT CASE WHEN level = 'REG' THEN 'reg' || code ELSE code END AS codgeo, time_period, value,
         json_extract_string(dimj, '$.OCS') AS ocs, json_extract_string(dimj, '$.TDW') AS tdw,
         json_extract_string(dimj, '$.RP_MEASURE') AS m
  FROM cur
  WHERE source = 'logements' AND level IN ('COM', 'DEP', 'REG') AND json_extract_string(dimj, '$.CARPARK') = '_T'
    AND regexp_matches(time_period, '^[0-9]{4}$')),
p AS (
  SELECT codgeo, CAST(time_period AS INTEGER) AS year,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = '_T' AND tdw = '_T') AS LOG,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = 'DW_MAIN' AND tdw = '_T') AS RP,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = 'DW_SEC_DW_OCC' AND tdw = '_T') AS RSECOCC,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = 'DW_VAC' AND tdw = '_T') AS LOGVAC,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = '_T' AND tdw = '1') AS MAISON,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = '_T' AND tdw = '2') AS APPART,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = 'DW_MAIN' AND tdw = '1') AS RPMAISON,
         max(value) FILTER (WHERE m = 'DWELLINGS' AND ocs = 'DW_MAIN' AND tdw = '2') AS RPAPPART,
         max(value) FILTER (WHERE m = 'ROOMS' AND ocs = 'DW_MAIN' AND tdw = '_T') AS NBPI_RP
  FROM c GROUP BY codgeo, time_period)
SELECT *, RP AS MEN, CASE WHEN RP <> 0 THEN round(NBPI_RP / RP, 5) END AS NB_MOY_PIECE FROM p
