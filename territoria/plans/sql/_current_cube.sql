parsed AS (
  SELECT id, source, created_at,
         json_extract(data, '$.dimensions') AS dimj,
         json_extract_string(data, '$.dimensions.GEO') AS geo,
         json_extract_string(data, '$.dimensions.TIME_PERIOD') AS time_period,
         array_to_string(list_transform(
             list_sort(list_filter(json_keys(data, '$.dimensions'), lambda k: k NOT IN ('GEO', 'TIME_PERIOD'))),
             lambda k: k || '=' || coalesce(json_extract_string(data, '$.dimensions."' || k || '"'), '')), '|') AS dims,
         json_extract_string(data, '$.measures.OBS_VALUE_NIVEAU.value') AS value_text
  FROM cube_records),
typed AS (
  SELECT *, split_part(geo, '-', 2) AS level, split_part(geo, '-', 3) AS code,
         CASE WHEN regexp_matches(trim(value_text), '^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(replace(trim(value_text), ',', '.') AS DOUBLE) END AS value
  FROM parsed),
cur AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY source, geo, time_period, dims ORDER BY created_at DESC, id DESC) = 1)
