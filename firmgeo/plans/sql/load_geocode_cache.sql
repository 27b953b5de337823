-- The saved cache parsed: key format, provider, hit / miss / invalid and the hit's point.
WITH c AS (
  SELECT cache_key, value_json,
         CASE WHEN json_valid(cache_key) THEN json_type(cache_key) = 'OBJECT'
                  AND json_extract(cache_key, '$.CONSULTA') IS NOT NULL
                  AND json_extract_string(cache_key, '$.PROVIDER') IS NOT NULL ELSE false END AS is_request,
         CASE WHEN coalesce(json_valid(value_json), false) THEN coalesce(json_type(value_json) = 'OBJECT'
                  AND json_type(value_json, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  AND json_type(value_json, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) ELSE false END AS is_hit
  FROM geocode_cache)
SELECT cache_key,
       CASE WHEN is_request THEN 'request' ELSE 'single_line' END AS format,
       CASE WHEN is_request THEN lower(json_extract_string(cache_key, '$.PROVIDER')) END AS provider,
       CASE WHEN value_json IS NULL THEN 'miss' WHEN is_hit THEN 'hit' ELSE 'invalid' END AS status,
       CASE WHEN is_hit THEN CAST(json_extract(value_json, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN is_hit THEN CAST(json_extract(value_json, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN is_hit THEN json_extract_string(value_json, '$.display_name') END AS display_name
FROM c
