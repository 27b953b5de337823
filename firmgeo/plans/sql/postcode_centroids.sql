-- Donor count and mean point per city, state and postcode digits of located rows.
SELECT cidade, uf, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS postcode,
       count(*) AS donors, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM registry
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND cidade IS NOT NULL AND uf IS NOT NULL
  AND regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') <> ''
GROUP BY 1, 2, 3
