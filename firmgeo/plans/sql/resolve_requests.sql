-- Distinct gazetteer requests of pending rows that the cache cannot answer, answered from the gazetteer inside the region box.
WITH req AS (
WITH r AS (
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
         CAST(NULL AS VARCHAR) AS q FROM r WHERE L <> '' AND N <> ''
  UNION ALL
  SELECT id, 2, L, C, U, 'Brasil', nullif(P, ''), NULL FROM r WHERE L <> ''
  UNION ALL
  SELECT id, 3, NULL, NULL, NULL, NULL, NULL,
         concat_ws(', ', nullif(L, ''), nullif(N, ''), nullif(B, ''), nullif(C, ''), nullif(U, ''), nullif(P, ''), 'Brasil')
  FROM r
  UNION ALL
  SELECT id, 4, NULL, NULL, NULL, NULL, NULL, P || ', ' || C || ', ' || U || ', Brasil' FROM r WHERE P <> '')
SELECT id, CAST(step AS INTEGER) AS step, street, city, state, country, postalcode, q,
       regexp_replace(upper(
         '{"consulta": ' ||
         CASE WHEN q IS NOT NULL THEN '{"q": ' || CAST(to_json(q) AS VARCHAR) || '}'
              ELSE '{"city": ' || CAST(to_json(city) AS VARCHAR) || ', "country": ' || CAST(to_json(country) AS VARCHAR)
                   || ', "postalcode": ' || coalesce(CAST(to_json(postalcode) AS VARCHAR), 'null')
                   || ', "state": ' || CAST(to_json(state) AS VARCHAR) || ', "street": ' || CAST(to_json(street) AS VARCHAR) || '}'
         END || ', "provider": "gazetteer"}'), '\s+', ' ', 'g') AS cache_key
FROM req),
c AS (
  SELECT cache_key FROM geocode_cache
  WHERE value_json IS NULL
     OR (json_valid(value_json) AND coalesce(json_type(value_json) = 'OBJECT'
         AND json_type(value_json, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         AND json_type(value_json, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false))),
todo AS (
  SELECT cache_key, any_value(street) AS street, any_value(city) AS city, any_value(q) AS q
  FROM req WHERE cache_key NOT IN (SELECT cache_key FROM c) GROUP BY cache_key),
streets AS (
  SELECT regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS gc, regexp_replace(upper(regexp_replace(coalesce(nome, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS gs,
         arg_min(latitude, place_id) AS glat, arg_min(longitude, place_id) AS glon
  FROM gazetteer WHERE kind = 'logradouro' GROUP BY 1, 2),
ceps AS (
  SELECT cep AS gp, regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS gc,
         arg_min(latitude, place_id) AS glat, arg_min(longitude, place_id) AS glon
  FROM gazetteer WHERE kind = 'cep' GROUP BY 1, 2),
a1 AS (
  SELECT t.cache_key, s.glat, s.glon FROM todo t
  LEFT JOIN streets s ON s.gc = regexp_replace(upper(regexp_replace(coalesce(t.city, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AND s.gs = regexp_replace(upper(regexp_replace(coalesce(t.street, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g')
  WHERE t.q IS NULL),
a2 AS (
  SELECT t.cache_key, g.glat, g.glon FROM todo t
  LEFT JOIN ceps g ON length(regexp_replace(split_part(t.q, ',', 1), '[^0-9]', '', 'g')) = 8
   AND g.gp = regexp_replace(split_part(t.q, ',', 1), '[^0-9]', '', 'g')
   AND g.gc = regexp_replace(upper(regexp_replace(coalesce(split_part(t.q, ',', 2), ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g')
  WHERE t.q IS NOT NULL),
ans AS (
  SELECT cache_key,
         coalesce(glat BETWEEN -24.40 AND -23.90 AND glon BETWEEN -50.95 AND -50.35, false) AS ok, glat, glon
  FROM (SELECT * FROM a1 UNION ALL SELECT * FROM a2))
SELECT cache_key, CASE WHEN ok THEN 'hit' ELSE 'miss' END AS status,
       CASE WHEN ok THEN glat END AS latitude, CASE WHEN ok THEN glon END AS longitude
FROM ans
