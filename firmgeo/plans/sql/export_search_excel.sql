-- Each search row as the semicolon line of the spreadsheet export (before contact and text filters).
WITH cc AS (
  SELECT upper(trim(strip_accents(cidade))) AS city, first(latitude) AS lat, first(longitude) AS lon
  FROM city_centres GROUP BY 1),
q AS (
  SELECT s.request_id, upper(trim(strip_accents(s.cidade))) AS city, upper(trim(coalesce(s.uf, ''))) AS state,
         s.term IS NULL AS no_term, trim(split_part(coalesce(s.term, ''), ' - ', 1)) AS t,
         coalesce(s.km, 15) AS km, coalesce(s.limit_rows, 500) AS lim,
         CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.latitude ELSE cc.lat END AS clat,
         CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.longitude ELSE cc.lon END AS clon
  FROM search_requests s LEFT JOIN cc ON upper(trim(strip_accents(s.cidade))) = cc.city),
city_rows AS (
  SELECT q.request_id, q.lim, r.*,
         row_number() OVER (PARTITION BY q.request_id ORDER BY r.cnpj NULLS LAST, r.id) AS rk
  FROM q JOIN registry r ON r.cidade = q.city AND r.uf = q.state
  WHERE q.no_term OR q.t = ''
     OR (CASE WHEN regexp_full_match(q.t, '[0-9]+') THEN coalesce(r.cnae_principal ILIKE q.t || '%', false)
              ELSE coalesce(r.descricao_cnae ILIKE '%' || upper(trim(strip_accents(q.t))) || '%', false) END)),
city_top AS (SELECT * FROM city_rows WHERE rk <= lim),
p AS (
  SELECT r.*, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) AS n1
  FROM registry r WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
qe AS (
  SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(clat)) ^ 2) AS n0
  FROM q WHERE clat IS NOT NULL AND clon IS NOT NULL),
d AS (
  SELECT qe.request_id, qe.city, qe.state, qe.km, qe.lim, p.*,
         2 * 6371008.8 * asin(least(1.0, sqrt(
             (p.n1 * cos(radians(p.latitude)) * cos(radians(p.longitude)) - qe.n0 * cos(radians(qe.clat)) * cos(radians(qe.clon))) ^ 2
           + (p.n1 * cos(radians(p.latitude)) * sin(radians(p.longitude)) - qe.n0 * cos(radians(qe.clat)) * sin(radians(qe.clon))) ^ 2
           + (p.n1 * 0.9933056200098587 * sin(radians(p.latitude)) - qe.n0 * 0.9933056200098587 * sin(radians(qe.clat))) ^ 2)
           / (2 * 6371008.8))) / 1000.0 AS dist
  FROM qe, p
  WHERE qe.no_term OR qe.t = '' OR coalesce(p.cnae_principal ILIKE qe.t || '%', false)
        OR coalesce(p.descricao_cnae ILIKE '%' || qe.t || '%', false)),
ranked AS (
  SELECT *, floor(dist * 100 + 0.5) / 100 AS distancia_km,
         row_number() OVER (PARTITION BY request_id ORDER BY floor(dist * 100 + 0.5) / 100, cnpj NULLS LAST, id) AS rk
  FROM d WHERE dist <= km),
radius AS (SELECT * FROM ranked WHERE rk <= lim AND cidade = city AND uf = state),
found AS (
  SELECT request_id, id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
         logradouro, numero, cep, telefone, email, latitude, longitude, geocoding_nivel, geocoding_origem, distancia_km
  FROM radius WHERE request_id IN (SELECT request_id FROM city_top)
  UNION ALL
  SELECT request_id, id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
         logradouro, numero, cep, telefone, email, latitude, longitude, geocoding_nivel, geocoding_origem,
         CAST(NULL AS DOUBLE) AS distancia_km
  FROM city_top WHERE request_id NOT IN (SELECT request_id FROM radius))
SELECT request_id, id,
       concat_ws(';',
         regexp_replace(regexp_replace(coalesce(CAST(cnpj AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(razao_social AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(nome_fantasia AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(cnae_principal AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(descricao_cnae AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(cidade AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(uf AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(bairro AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(logradouro AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(numero AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(cep AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(telefone AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(email AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(latitude AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(longitude AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(geocoding_nivel AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(geocoding_origem AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g'),
         regexp_replace(regexp_replace(coalesce(CAST(distancia_km AS VARCHAR), ''), '[;\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS line
FROM found
