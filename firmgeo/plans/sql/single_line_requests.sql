-- One free-text address per pending row of the target cities, ending in Brasil, with its cache key.
WITH r AS (
  SELECT id, concat_ws(', ',
    CASE WHEN coalesce(logradouro, '') <> '' THEN regexp_replace(logradouro, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(numero, '') <> '' THEN regexp_replace(numero, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(bairro, '') <> '' THEN regexp_replace(bairro, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(cidade, '') <> '' THEN regexp_replace(cidade, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(uf, '') <> '' THEN regexp_replace(uf, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(cep, '') <> '' THEN regexp_replace(cep, '^\s+|\s+$', '', 'g') END,
    'Brasil') AS q
  FROM registry
  WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres))
SELECT id, q, upper(regexp_replace(q, '^\s+|\s+$', '', 'g')) AS cache_key FROM r
