-- Each search's map layer: first 3000 located rows by position, stacking counts, display offsets, drawing order.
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
  FROM city_top WHERE request_id NOT IN (SELECT request_id FROM radius)),
view AS (
  SELECT f.* FROM found f JOIN search_requests s ON f.request_id = s.request_id
  WHERE (CASE s.contact WHEN 'email' THEN coalesce(f.email, '') <> ''
                        WHEN 'telefone' THEN coalesce(f.telefone, '') <> ''
                        WHEN 'ambos' THEN coalesce(f.email, '') <> '' AND coalesce(f.telefone, '') <> ''
                        ELSE true END)
    AND (s.q IS NULL OR s.q = ''
         OR contains(lower(coalesce(f.razao_social, '')), lower(s.q)) OR contains(lower(coalesce(f.nome_fantasia, '')), lower(s.q))
         OR contains(lower(coalesce(f.cnae_principal, '')), lower(s.q)) OR contains(lower(coalesce(f.descricao_cnae, '')), lower(s.q))
         OR contains(lower(coalesce(f.cidade, '')), lower(s.q)) OR contains(lower(coalesce(f.bairro, '')), lower(s.q))
         OR contains(lower(coalesce(f.cnpj, '')), lower(s.q)))),
sorted AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distancia_km ASC NULLS FIRST, cnpj NULLS LAST, id) AS position
  FROM view),
sub AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY position) AS k FROM sorted
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE k <= 3000),
lat5_1 AS (
  SELECT *, abs(latitude) * 100000.0 AS lat5_p, abs(latitude) * 134217729.0 AS lat5_t FROM sub),
lat5_2 AS (
  SELECT *, lat5_t - (lat5_t - abs(latitude)) AS lat5_hi FROM lat5_1),
lat5_3 AS (
  SELECT *, (lat5_hi * 100000.0 - lat5_p) + (abs(latitude) - lat5_hi) * 100000.0 AS lat5_err,
         floor(lat5_p) AS lat5_f FROM lat5_2),
lat5_4 AS (
  SELECT *, sign(latitude) * (lat5_f + CASE WHEN (lat5_p - (lat5_f + 0.5)) + lat5_err >= 0 THEN 1 ELSE 0 END)
            / 100000.0 AS lat5 FROM lat5_3),
lon5_1 AS (
  SELECT *, abs(longitude) * 100000.0 AS lon5_p, abs(longitude) * 134217729.0 AS lon5_t FROM lat5_4),
lon5_2 AS (
  SELECT *, lon5_t - (lon5_t - abs(longitude)) AS lon5_hi FROM lon5_1),
lon5_3 AS (
  SELECT *, (lon5_hi * 100000.0 - lon5_p) + (abs(longitude) - lon5_hi) * 100000.0 AS lon5_err,
         floor(lon5_p) AS lon5_f FROM lon5_2),
lon5_4 AS (
  SELECT *, sign(longitude) * (lon5_f + CASE WHEN (lon5_p - (lon5_f + 0.5)) + lon5_err >= 0 THEN 1 ELSE 0 END)
            / 100000.0 AS lon5 FROM lon5_3),
ly AS (
  SELECT *, count(*) OVER (PARTITION BY request_id, lat5, lon5) AS shared,
         coalesce(lower(geocoding_nivel) IN ('cep', 'bairro', 'cidade', 'temporario'), false) AS approx,
         CASE WHEN coalesce(cnpj, '') <> '' THEN cnpj
              WHEN coalesce(razao_social, '') <> '' THEN razao_social
              ELSE CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) END AS hkey
  FROM lon5_4),
hh AS (
  SELECT *, list_reduce(list_transform(string_split(hkey, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                        lambda acc, c: (acc * 31 + c) % 4294967296, CAST(0 AS BIGINT)) AS hu
  FROM ly),
gg AS (SELECT *, abs(CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END) AS ha FROM hh),
rr AS (
  SELECT *, (ha % 360) * pi() / 180 AS angle,
         least(0.006, (CASE WHEN approx THEN 0.0009 ELSE 0.00045 END) + (ha % 13) * 0.00016
                      + least(shared, 80) * 0.000025) AS rad,
         approx OR shared > 1 AS moved,
         row_number() OVER (PARTITION BY request_id ORDER BY approx DESC, position) AS draw
  FROM gg)
SELECT request_id, id, position, shared,
       CASE WHEN moved THEN latitude + sin(angle) * rad ELSE latitude END AS display_latitude,
       CASE WHEN moved THEN longitude + cos(angle) * rad ELSE longitude END AS display_longitude,
       approx AS approximate, draw
FROM rr
