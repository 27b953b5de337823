-- Pending rows of the target cities in street order; first 100.
WITH cities AS (SELECT cidade, row_number() OVER () AS rk FROM city_centres)
SELECT r.id, r.cnpj, r.cidade, r.uf, r.bairro, r.logradouro, r.numero, r.cep
FROM registry r JOIN cities c ON r.cidade = c.cidade
WHERE r.latitude IS NULL OR r.longitude IS NULL
ORDER BY c.rk, r.bairro NULLS LAST, r.logradouro NULLS LAST, r.numero NULLS LAST, r.id
LIMIT 100
