-- Pending rows of the target cities located from the latest recorded nominatim answer of their lowest hitting ladder step, stored as exact.
WITH req AS (
WITH rr AS (
  SELECT id,
         regexp_replace(upper(regexp_replace(coalesce(logradouro, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS L,
         regexp_replace(upper(regexp_replace(coalesce(numero, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS N,
         regexp_replace(upper(regexp_replace(coalesce(bairro, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS B,
         regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS C,
         regexp_replace(upper(regexp_replace(coalesce(uf, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS U,
         regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS P
  FROM registry
  WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres)),
req AS (
  SELECT id, 1 AS step, N || ' ' || L AS street, C AS city, U AS state, 'Brasil' AS country, nullif(P, '') AS postalcode,
         CAST(NULL AS VARCHAR) AS q FROM rr WHERE L <> '' AND N <> ''
  UNION ALL
  SELECT id, 2, L, C, U, 'Brasil', nullif(P, ''), NULL FROM rr WHERE L <> ''
  UNION ALL
  SELECT id, 3, NULL, NULL, NULL, NULL, NULL,
         concat_ws(', ', nullif(L, ''), nullif(N, ''), nullif(B, ''), nullif(C, ''), nullif(U, ''), nullif(P, ''), 'Brasil')
  FROM rr
  UNION ALL
  SELECT id, 4, NULL, NULL, NULL, NULL, NULL, P || ', ' || C || ', ' || U || ', Brasil' FROM rr WHERE P <> '')
SELECT id, CAST(step AS INTEGER) AS step, street, city, state, country, postalcode, q,
       regexp_replace(upper(
         '{"consulta": ' ||
         CASE WHEN q IS NOT NULL THEN '{"q": ' || CAST(to_json(q) AS VARCHAR) || '}'
              ELSE '{"city": ' || CAST(to_json(city) AS VARCHAR) || ', "country": ' || CAST(to_json(country) AS VARCHAR)
                   || ', "postalcode": ' || coalesce(CAST(to_json(postalcode) AS VARCHAR), 'null')
                   || ', "state": ' || CAST(to_json(state) AS VARCHAR) || ', "street": ' || CAST(to_json(street) AS VARCHAR) || '}'
         END || ', "provider": "nominatim"}'), '\s+', ' ', 'g') AS cache_key
FROM req),
latest_resp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, response_id DESC) AS rn
    FROM provider_responses WHERE provider = 'nominatim') WHERE rn = 1),
r AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) END AS jt
  FROM latest_resp),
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
  FROM r LEFT JOIN chosen c ON r.response_id = c.response_id),
bc AS (
SELECT response_id, request_key, provider, status,
       CASE WHEN status = 'hit' THEN CAST(pos AS INTEGER) END AS candidate,
       CASE WHEN status = 'hit' THEN lat END AS latitude,
       CASE WHEN status = 'hit' THEN lon END AS longitude,
       CASE WHEN status = 'hit' THEN name END AS display_name,
       CASE WHEN status = 'hit' AND provider = 'google' THEN lt END AS location_type
FROM st),
hits AS (
  SELECT req.id, req.step, bc.latitude, bc.longitude
  FROM req JOIN bc ON req.cache_key = bc.request_key WHERE bc.status = 'hit'),
best AS (
  SELECT id, arg_min(latitude, step) AS plat, arg_min(longitude, step) AS plon FROM hits GROUP BY id)
SELECT r.id, r.cnpj, r.razao_social, r.nome_fantasia, r.cnae_principal, r.descricao_cnae, r.cidade, r.uf, r.bairro,
       r.logradouro, r.numero, r.cep, r.telefone, r.email,
       CASE WHEN b.id IS NOT NULL THEN b.plat ELSE r.latitude END AS latitude, CASE WHEN b.id IS NOT NULL THEN b.plon ELSE r.longitude END AS longitude,
       CASE WHEN b.id IS NOT NULL THEN 'exato' ELSE r.geocoding_nivel END AS geocoding_nivel,
       CASE WHEN b.id IS NOT NULL THEN 'nominatim' ELSE r.geocoding_origem END AS geocoding_origem,
       CASE WHEN b.id IS NOT NULL THEN TIMESTAMP '2026-06-01 00:00:00' ELSE r.geocoding_atualizado_em END AS geocoding_atualizado_em
FROM registry r LEFT JOIN best b ON r.id = b.id
