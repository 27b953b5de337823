-- One pending row per city and upper-trimmed neighbourhood (complete address first, then lowest id); city rank, group key, id; first 100.
WITH cities AS (SELECT cidade, row_number() OVER () AS rk FROM city_centres),
e AS (
  SELECT r.*, upper(trim(bairro)) AS gk,
         (upper(trim(coalesce(logradouro, ''))) <> '' AND upper(trim(coalesce(numero, ''))) <> '') AS complete
  FROM registry r
  WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres)),
g AS (
  SELECT e.*, row_number() OVER (PARTITION BY cidade, gk ORDER BY NOT complete, id) AS rn,
         count(*) OVER (PARTITION BY cidade, gk) AS n
  FROM e WHERE bairro IS NOT NULL AND bairro <> '')
SELECT g.id, g.cnpj, g.cidade, g.uf, g.bairro, g.logradouro, g.numero, g.cep
FROM g JOIN cities c ON g.cidade = c.cidade
WHERE rn = 1
ORDER BY rk, gk, id
LIMIT 100
