-- The first 1000 pending rows of the target cities located by their one-line address: cache first, then the gazetteer's postcode rule (no region test); coordinates only.
WITH todo AS (
  SELECT * FROM registry
  WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres)
  ORDER BY cidade, id LIMIT 1000),
q AS (
  SELECT id, concat_ws(', ',
    CASE WHEN coalesce(logradouro, '') <> '' THEN regexp_replace(logradouro, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(numero, '') <> '' THEN regexp_replace(numero, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(bairro, '') <> '' THEN regexp_replace(bairro, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(cidade, '') <> '' THEN regexp_replace(cidade, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(uf, '') <> '' THEN regexp_replace(uf, '^\s+|\s+$', '', 'g') END,
    CASE WHEN coalesce(cep, '') <> '' THEN regexp_replace(cep, '^\s+|\s+$', '', 'g') END,
    'Brasil') AS q
  FROM todo),
k AS (SELECT id, q, upper(regexp_replace(q, '^\s+|\s+$', '', 'g')) AS cache_key FROM q),
c AS (
  SELECT cache_key,
         CASE WHEN value_json IS NULL THEN 'miss'
              WHEN NOT json_valid(value_json) THEN NULL
              WHEN coalesce(json_type(value_json) = 'OBJECT'
                   AND json_type(value_json, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   AND json_type(value_json, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) THEN 'hit'
         END AS status, value_json
  FROM geocode_cache),
ceps AS (
  SELECT cep, regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS city,
         arg_min(latitude, place_id) AS glat, arg_min(longitude, place_id) AS glon
  FROM gazetteer WHERE kind = 'cep' GROUP BY 1, 2),
l AS (
  SELECT k.id, c.status,
         CASE WHEN c.status = 'hit' THEN CAST(json_extract(c.value_json, '$.latitude') AS DOUBLE) END AS clat,
         CASE WHEN c.status = 'hit' THEN CAST(json_extract(c.value_json, '$.longitude') AS DOUBLE) END AS clon,
         regexp_replace(split_part(k.q, ',', 1), '[^0-9]', '', 'g') AS first,
         regexp_replace(upper(regexp_replace(split_part(k.q, ',', 2), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS second
  FROM k LEFT JOIN c ON k.cache_key = c.cache_key AND c.status IS NOT NULL),
pt AS (
  SELECT l.id,
         CASE WHEN l.status = 'hit' THEN l.clat WHEN l.status IS NULL THEN g.glat END AS plat,
         CASE WHEN l.status = 'hit' THEN l.clon WHEN l.status IS NULL THEN g.glon END AS plon
  FROM l LEFT JOIN ceps g ON length(l.first) = 8 AND g.cep = l.first AND g.city = l.second)
SELECT r.id, r.cnpj, r.razao_social, r.nome_fantasia, r.cnae_principal, r.descricao_cnae, r.cidade, r.uf, r.bairro,
       r.logradouro, r.numero, r.cep, r.telefone, r.email,
       CASE WHEN pt.plat IS NOT NULL AND pt.plon IS NOT NULL THEN pt.plat ELSE r.latitude END AS latitude,
       CASE WHEN pt.plat IS NOT NULL AND pt.plon IS NOT NULL THEN pt.plon ELSE r.longitude END AS longitude,
       r.geocoding_nivel, r.geocoding_origem, r.geocoding_atualizado_em
FROM registry r LEFT JOIN pt ON r.id = pt.id
