-- Postcodes with pending rows of the target cities and no located row; lowest-id pending row each, first 500 by id.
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
LIMIT 500
