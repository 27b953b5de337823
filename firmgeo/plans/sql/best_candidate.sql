-- Each recorded provider answer classified as hit, miss or error, with the first candidate inside the region box.
WITH r AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) END AS jt
  FROM provider_responses),
nom AS (
  SELECT r.response_id, i + 1 AS pos,
         TRY_CAST(trim(json_extract_string(r.body, '$[' || i || '].lat')) AS DOUBLE) AS lat,
         TRY_CAST(trim(json_extract_string(r.body, '$[' || i || '].lon')) AS DOUBLE) AS lon,
         coalesce(json_extract_string(r.body, '$[' || i || '].display_name'), '') AS name
  FROM r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body) AS BIGINT))) AS i)
  WHERE r.provider <> 'google' AND r.jt = 'ARRAY'),
goo AS (
  SELECT r.response_id, i + 1 AS pos,
         TRY_CAST(json_extract(r.body, '$.results[' || i || '].geometry.location.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract(r.body, '$.results[' || i || '].geometry.location.lng') AS DOUBLE) AS lon,
         coalesce(json_extract_string(r.body, '$.results[' || i || '].formatted_address'), '') AS name,
         coalesce(json_extract_string(r.body, '$.results[' || i || '].geometry.location_type'), '') AS lt
  FROM r, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(r.body, '$.results'), 0) AS BIGINT))) AS i)
  WHERE r.provider = 'google' AND r.jt = 'OBJECT'
    AND json_extract_string(r.body, '$.status') = 'OK'),
cand AS (
  SELECT response_id, pos, lat, lon, name, CAST(NULL AS VARCHAR) AS lt FROM nom
  UNION ALL SELECT response_id, pos, lat, lon, name, lt FROM goo),
firsts AS (
  SELECT response_id, min(pos) AS pos FROM cand
  WHERE lat BETWEEN -24.40 AND -23.90 AND lon BETWEEN -50.95 AND -50.35
  GROUP BY response_id),
chosen AS (SELECT c.* FROM cand c JOIN firsts f ON c.response_id = f.response_id AND c.pos = f.pos),
st AS (
  SELECT r.response_id, r.request_key, r.provider,
         CASE WHEN r.jt IS NULL THEN 'error'
              WHEN r.provider = 'google' AND r.jt <> 'OBJECT' THEN 'error'
              WHEN r.provider = 'google' AND json_extract_string(r.body, '$.status') = 'ZERO_RESULTS' THEN 'miss'
              WHEN r.provider = 'google' AND coalesce(json_extract_string(r.body, '$.status'), '') <> 'OK' THEN 'error'
              WHEN r.provider <> 'google' AND r.jt <> 'ARRAY' THEN 'error'
              WHEN c.response_id IS NOT NULL THEN 'hit'
              ELSE 'miss' END AS status,
         c.pos, c.lat, c.lon, c.name, c.lt
  FROM r LEFT JOIN chosen c ON r.response_id = c.response_id)
SELECT response_id, request_key, provider, status,
       CASE WHEN status = 'hit' THEN CAST(pos AS INTEGER) END AS candidate,
       CASE WHEN status = 'hit' THEN lat END AS latitude,
       CASE WHEN status = 'hit' THEN lon END AS longitude,
       CASE WHEN status = 'hit' THEN name END AS display_name,
       CASE WHEN status = 'hit' AND provider = 'google' THEN lt END AS location_type
FROM st
