-- Located registry rows within 15 km of the first city centre, nearest 1000.
WITH c AS (SELECT latitude AS clat, longitude AS clon FROM city_centres LIMIT 1),
ce AS (
  SELECT clat, clon, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(clat)) ^ 2) AS n0 FROM c),
c3 AS (
  SELECT n0 * cos(radians(clat)) * cos(radians(clon)) AS x0,
         n0 * cos(radians(clat)) * sin(radians(clon)) AS y0,
         n0 * 0.9933056200098587 * sin(radians(clat)) AS z0 FROM ce),
p AS (
  SELECT r.*, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) AS n1
  FROM registry r WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT p.*, 2 * 6371008.8 * asin(least(1.0, sqrt(
      (n1 * cos(radians(latitude)) * cos(radians(longitude)) - x0) ^ 2
    + (n1 * cos(radians(latitude)) * sin(radians(longitude)) - y0) ^ 2
    + (n1 * 0.9933056200098587 * sin(radians(latitude)) - z0) ^ 2) / (2 * 6371008.8))) / 1000.0 AS dist
  FROM p, c3)
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email, latitude, longitude,
       floor(dist * 100 + 0.5) / 100 AS distancia_km
FROM d WHERE dist <= 15
ORDER BY distancia_km, cnpj NULLS LAST, id
LIMIT 1000
