-- Brute force: every search request against every located row; nearest limit_rows per request.
WITH cc AS (SELECT upper(trim(strip_accents(cidade))) AS city, latitude, longitude FROM city_centres),
q AS (
  SELECT s.request_id,
         CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.latitude ELSE cc.latitude END AS clat,
         CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.longitude ELSE cc.longitude END AS clon,
         coalesce(s.km, 15) AS km, coalesce(s.limit_rows, 1000) AS lim,
         s.term IS NULL AS no_term, trim(split_part(coalesce(s.term, ''), ' - ', 1)) AS t
  FROM search_requests s LEFT JOIN cc ON upper(trim(strip_accents(s.cidade))) = cc.city),
qe AS (
  SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(clat)) ^ 2) AS n0
  FROM q WHERE clat IS NOT NULL AND clon IS NOT NULL),
p AS (
  SELECT id, cnpj, cnae_principal, descricao_cnae, latitude, longitude,
         6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) AS n1
  FROM registry WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT qe.request_id, qe.km, qe.lim, p.id, p.cnpj,
         2 * 6371008.8 * asin(least(1.0, sqrt(
             (p.n1 * cos(radians(p.latitude)) * cos(radians(p.longitude)) - qe.n0 * cos(radians(qe.clat)) * cos(radians(qe.clon))) ^ 2
           + (p.n1 * cos(radians(p.latitude)) * sin(radians(p.longitude)) - qe.n0 * cos(radians(qe.clat)) * sin(radians(qe.clon))) ^ 2
           + (p.n1 * 0.9933056200098587 * sin(radians(p.latitude)) - qe.n0 * 0.9933056200098587 * sin(radians(qe.clat))) ^ 2)
           / (2 * 6371008.8))) / 1000.0 AS dist
  FROM qe, p
  WHERE qe.no_term OR qe.t = '' OR coalesce(p.cnae_principal ILIKE qe.t || '%', false)
        OR coalesce(p.descricao_cnae ILIKE '%' || qe.t || '%', false)),
r AS (
  SELECT request_id, id, cnpj, floor(dist * 100 + 0.5) / 100 AS distancia_km, lim,
         row_number() OVER (PARTITION BY request_id ORDER BY floor(dist * 100 + 0.5) / 100, cnpj NULLS LAST, id) AS rk
  FROM d WHERE dist <= km)
SELECT request_id, id, cnpj, distancia_km, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= lim
