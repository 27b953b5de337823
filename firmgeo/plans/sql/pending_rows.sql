-- First 1000 unlocated rows of the target cities by city, then id.
SELECT id, cnpj, cidade, uf, bairro, logradouro, numero, cep
FROM registry
WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres)
ORDER BY cidade, id
LIMIT 1000
