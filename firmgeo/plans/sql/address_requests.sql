-- The ladder of up to four geocoding requests per pending row of the target cities, with cache keys.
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
         END || ', "provider": "nominatim"}'), '\s+', ' ', 'g') AS cache_key
FROM req
