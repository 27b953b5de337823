-- Up to three geocoding requests per unseeded postcode item: street, dashed postcode text, plain postcode text.
WITH it AS (
WITH r AS (SELECT *, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS pc FROM registry),
items AS (
  SELECT cidade, pc, min(id) AS id FROM r
  WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres) AND pc <> ''
  GROUP BY cidade, pc),
seeded AS (SELECT DISTINCT cidade, pc FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND pc <> '')
SELECT i.id, i.cidade, r.uf, i.pc AS cep, r.logradouro
FROM items i JOIN r ON r.id = i.id
WHERE NOT EXISTS (SELECT 1 FROM seeded s WHERE s.cidade = i.cidade AND s.pc = i.pc)
ORDER BY i.id
LIMIT 500),
req AS (
  SELECT id, 1 AS step, logradouro AS street, cidade AS city, uf AS state, 'Brasil' AS country, cep AS postalcode,
         CAST(NULL AS VARCHAR) AS q FROM it WHERE coalesce(logradouro, '') <> ''
  UNION ALL
  SELECT id, 2, NULL, NULL, NULL, NULL, NULL, substr(cep, 1, 5) || '-' || substr(cep, 6) || ', ' || cidade || ', ' || uf || ', Brasil' FROM it
  UNION ALL
  SELECT id, 3, NULL, NULL, NULL, NULL, NULL, cep || ', ' || cidade || ', ' || uf || ', Brasil' FROM it)
SELECT id, CAST(step AS INTEGER) AS step, street, city, state, country, postalcode, q,
       regexp_replace(upper(regexp_replace(
         '{"consulta": ' ||
         CASE WHEN q IS NOT NULL THEN '{"q": ' || CAST(to_json(q) AS VARCHAR) || '}'
              ELSE '{"city": ' || CAST(to_json(city) AS VARCHAR) || ', "country": ' || CAST(to_json(country) AS VARCHAR)
                   || ', "postalcode": ' || coalesce(CAST(to_json(postalcode) AS VARCHAR), 'null')
                   || ', "state": ' || CAST(to_json(state) AS VARCHAR) || ', "street": ' || CAST(to_json(street) AS VARCHAR) || '}'
         END || ', "provider": "nominatim"}', '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS cache_key
FROM req
