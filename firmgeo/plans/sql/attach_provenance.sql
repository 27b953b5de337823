-- Default radius search with level and origin of the highest-id registry row of each key.
WITH c AS (SELECT latitude AS clat, longitude AS clon FROM city_centres LIMIT 1),
c3 AS (
  SELECT n0 * cos(radians(clat)) * cos(radians(clon)) AS x0, n0 * cos(radians(clat)) * sin(radians(clon)) AS y0,
         n0 * 0.9933056200098587 * sin(radians(clat)) AS z0
  FROM (SELECT clat, clon, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(clat)) ^ 2) AS n0 FROM c)),
p AS (
  SELECT r.*, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) AS n1
  FROM registry r WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT p.id, p.cnpj, 2 * 6371008.8 * asin(least(1.0, sqrt(
      (n1 * cos(radians(latitude)) * cos(radians(longitude)) - x0) ^ 2
    + (n1 * cos(radians(latitude)) * sin(radians(longitude)) - y0) ^ 2
    + (n1 * 0.9933056200098587 * sin(radians(latitude)) - z0) ^ 2) / (2 * 6371008.8))) / 1000.0 AS dist
  FROM p, c3),
res AS (
  SELECT id, cnpj, floor(dist * 100 + 0.5) / 100 AS distancia_km FROM d WHERE dist <= 15
  ORDER BY distancia_km, cnpj NULLS LAST, id LIMIT 1000),
prov AS (
  SELECT cnpj, arg_max_null(geocoding_nivel, id) AS geocoding_nivel, arg_max_null(geocoding_origem, id) AS geocoding_origem
  FROM registry WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT res.id, res.cnpj, res.distancia_km, prov.geocoding_nivel, prov.geocoding_origem
FROM res LEFT JOIN prov ON res.cnpj = prov.cnpj
