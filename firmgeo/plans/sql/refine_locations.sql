-- Unlocated or stacked points of the target cities re-geocoded for display from the cache or the gazetteer's postcode rule; nothing stored.
WITH pts AS (
  SELECT * FROM registry WHERE cidade IN (SELECT cidade FROM city_centres) AND latitude IS NOT NULL AND longitude IS NOT NULL),
lat5_1 AS (
  SELECT *, abs(latitude) * 100000.0 AS lat5_p, abs(latitude) * 134217729.0 AS lat5_t FROM pts),
lat5_2 AS (
  SELECT *, lat5_t - (lat5_t - abs(latitude)) AS lat5_hi FROM lat5_1),
lat5_3 AS (
  SELECT *, (lat5_hi * 100000.0 - lat5_p) + (abs(latitude) - lat5_hi) * 100000.0 AS lat5_err,
         floor(lat5_p) AS lat5_f FROM lat5_2),
lat5_4 AS (
  SELECT *, sign(latitude) * (lat5_f + CASE WHEN (lat5_p - (lat5_f + 0.5)) + lat5_err >= 0 THEN 1 ELSE 0 END)
            / 100000.0 AS lat5 FROM lat5_3),
lon5_1 AS (
  SELECT *, abs(longitude) * 100000.0 AS lon5_p, abs(longitude) * 134217729.0 AS lon5_t FROM lat5_4),
lon5_2 AS (
  SELECT *, lon5_t - (lon5_t - abs(longitude)) AS lon5_hi FROM lon5_1),
lon5_3 AS (
  SELECT *, (lon5_hi * 100000.0 - lon5_p) + (abs(longitude) - lon5_hi) * 100000.0 AS lon5_err,
         floor(lon5_p) AS lon5_f FROM lon5_2),
lon5_4 AS (
  SELECT *, sign(longitude) * (lon5_f + CASE WHEN (lon5_p - (lon5_f + 0.5)) + lon5_err >= 0 THEN 1 ELSE 0 END)
            / 100000.0 AS lon5 FROM lon5_3),
stacked AS (SELECT id FROM (SELECT id, count(*) OVER (PARTITION BY lat5, lon5) AS n FROM lon5_4) WHERE n > 1),
todo AS (
  SELECT * FROM registry
  WHERE cidade IN (SELECT cidade FROM city_centres)
    AND (latitude IS NULL OR longitude IS NULL OR id IN (SELECT id FROM stacked))),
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
         CASE WHEN l.status = 'hit' THEN l.clat
              WHEN l.status IS NULL AND g.glat BETWEEN -24.40 AND -23.90 AND g.glon BETWEEN -50.95 AND -50.35 THEN g.glat END AS plat,
         CASE WHEN l.status = 'hit' THEN l.clon
              WHEN l.status IS NULL AND g.glat BETWEEN -24.40 AND -23.90 AND g.glon BETWEEN -50.95 AND -50.35 THEN g.glon END AS plon
  FROM l LEFT JOIN ceps g ON length(l.first) = 8 AND g.cep = l.first AND g.city = l.second)
SELECT t.id,
       CASE WHEN hit THEN t.plat ELSE t.latitude END AS latitude,
       CASE WHEN hit THEN t.plon ELSE t.longitude END AS longitude,
       CASE WHEN hit THEN 'temporario' ELSE t.geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'gazetteer_frontend' ELSE t.geocoding_origem END AS geocoding_origem,
       hit AS refined
FROM (SELECT t.*, pt.plat, pt.plon, coalesce(pt.plat IS NOT NULL AND pt.plon IS NOT NULL, false) AS hit
      FROM todo t LEFT JOIN pt ON t.id = pt.id) t
