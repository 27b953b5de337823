-- Rows and contact / coordinate coverage per city plus an overall row (cidade NULL).
WITH g AS (
  SELECT cidade, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(email, '') <> '') AS with_email,
         count(*) FILTER (WHERE coalesce(telefone, '') <> '') AS with_phone,
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located
  FROM registry GROUP BY cidade
  UNION ALL
  SELECT NULL, count(*),
         count(*) FILTER (WHERE coalesce(email, '') <> ''),
         count(*) FILTER (WHERE coalesce(telefone, '') <> ''),
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  FROM registry)
SELECT cidade, rows, with_email, with_phone, located,
       with_email / rows AS share_email, with_phone / rows AS share_phone, located / rows AS share_located
FROM g
