-- Address geocoding after the default cascade: the first 500 pending rows in street order, their ladders answered from the cache or the gazetteer; hits stored as exact.
WITH b AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
         logradouro, numero, cep, telefone, email, latitude, longitude,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(geocoding_nivel, '') = ''
              THEN 'legado' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(geocoding_nivel, '') = ''
              THEN 'anterior' ELSE geocoding_origem END AS geocoding_origem,
         geocoding_atualizado_em
  FROM registry),
r AS (
  SELECT *, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS k_cep,
         upper(trim(coalesce(logradouro, ''))) AS k_st, upper(trim(coalesce(numero, ''))) AS k_no,
         (latitude IS NULL OR longitude IS NULL) AS is_pending
  FROM b),
donors AS (
  SELECT cidade, uf, k_cep, k_st, k_no, min(latitude) AS dlat, min(longitude) AS dlon
  FROM r WHERE NOT is_pending AND k_st <> '' AND k_no <> ''
  GROUP BY cidade, uf, k_cep, k_st, k_no),
j AS (
  SELECT r.*, d.dlat, d.dlon,
         (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_st <> '' AND r.k_no <> ''
          AND d.dlat IS NOT NULL) AS hit
  FROM r LEFT JOIN donors d
    ON r.cidade = d.cidade AND r.uf = d.uf AND r.k_cep = d.k_cep AND r.k_st = d.k_st AND r.k_no = d.k_no),
casc AS (
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email,
       CASE WHEN hit THEN dlat ELSE latitude END AS latitude,
       CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
       CASE WHEN hit THEN 'mesmo_endereco' ELSE geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
       CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
FROM j),
cities AS (SELECT cidade, row_number() OVER () AS rk FROM city_centres),
sample AS (
  SELECT c.* FROM casc c JOIN cities ci ON c.cidade = ci.cidade
  WHERE c.latitude IS NULL OR c.longitude IS NULL
  ORDER BY ci.rk, c.bairro NULLS LAST, c.logradouro NULLS LAST, c.numero NULLS LAST, c.id
  LIMIT 500),
rr AS (
  SELECT id, regexp_replace(upper(regexp_replace(coalesce(logradouro, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS L, regexp_replace(upper(regexp_replace(coalesce(numero, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS N, regexp_replace(upper(regexp_replace(coalesce(bairro, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS B,
         regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS C, regexp_replace(upper(regexp_replace(coalesce(uf, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS U, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS P
  FROM sample),
preq AS (
  SELECT id, 1 AS step, N || ' ' || L AS street, C AS city, U AS state, 'Brasil' AS country, nullif(P, '') AS postalcode,
         CAST(NULL AS VARCHAR) AS q FROM rr WHERE L <> '' AND N <> ''
  UNION ALL
  SELECT id, 2, L, C, U, 'Brasil', nullif(P, ''), NULL FROM rr WHERE L <> ''
  UNION ALL
  SELECT id, 3, NULL, NULL, NULL, NULL, NULL,
         concat_ws(', ', nullif(L, ''), nullif(N, ''), nullif(B, ''), nullif(C, ''), nullif(U, ''), nullif(P, ''), 'Brasil')
  FROM rr
  UNION ALL
  SELECT id, 4, NULL, NULL, NULL, NULL, NULL, P || ', ' || C || ', ' || U || ', Brasil' FROM rr WHERE P <> ''),
keyed AS (
  SELECT *, regexp_replace(upper(
         '{"consulta": ' ||
         CASE WHEN q IS NOT NULL THEN '{"q": ' || CAST(to_json(q) AS VARCHAR) || '}'
              ELSE '{"city": ' || CAST(to_json(city) AS VARCHAR) || ', "country": ' || CAST(to_json(country) AS VARCHAR)
                   || ', "postalcode": ' || coalesce(CAST(to_json(postalcode) AS VARCHAR), 'null')
                   || ', "state": ' || CAST(to_json(state) AS VARCHAR) || ', "street": ' || CAST(to_json(street) AS VARCHAR) || '}'
         END || ', "provider": "gazetteer"}'), '\s+', ' ', 'g') AS cache_key
  FROM preq),
cache AS (
  SELECT cache_key,
         CASE WHEN value_json IS NULL THEN 'miss'
              WHEN NOT json_valid(value_json) THEN NULL
              WHEN coalesce(json_type(value_json) = 'OBJECT'
                   AND json_type(value_json, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   AND json_type(value_json, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) THEN 'hit'
         END AS status, value_json
  FROM geocode_cache),
streets AS (
  SELECT regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS gc, regexp_replace(upper(regexp_replace(coalesce(nome, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS gs,
         arg_min(latitude, place_id) AS glat, arg_min(longitude, place_id) AS glon
  FROM gazetteer WHERE kind = 'logradouro' GROUP BY 1, 2),
ceps AS (
  SELECT cep AS gp, regexp_replace(upper(regexp_replace(coalesce(cidade, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS gc,
         arg_min(latitude, place_id) AS glat, arg_min(longitude, place_id) AS glon
  FROM gazetteer WHERE kind = 'cep' GROUP BY 1, 2),
answered AS (
  SELECT k.id, k.step,
         CASE WHEN c.status = 'hit' THEN CAST(json_extract(c.value_json, '$.latitude') AS DOUBLE)
              WHEN c.status IS NULL AND coalesce(g.glat BETWEEN -24.40 AND -23.90 AND g.glon BETWEEN -50.95 AND -50.35, false) THEN g.glat END AS plat,
         CASE WHEN c.status = 'hit' THEN CAST(json_extract(c.value_json, '$.longitude') AS DOUBLE)
              WHEN c.status IS NULL AND coalesce(g.glat BETWEEN -24.40 AND -23.90 AND g.glon BETWEEN -50.95 AND -50.35, false) THEN g.glon END AS plon
  FROM keyed k
  LEFT JOIN cache c ON k.cache_key = c.cache_key AND c.status IS NOT NULL
  LEFT JOIN (
    SELECT 's' AS t, gc, gs, CAST(NULL AS VARCHAR) AS gp, glat, glon FROM streets
    UNION ALL SELECT 'c', gc, NULL, gp, glat, glon FROM ceps) g
    ON (k.q IS NULL AND g.t = 's' AND g.gc = regexp_replace(upper(regexp_replace(coalesce(k.city, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AND g.gs = regexp_replace(upper(regexp_replace(coalesce(k.street, ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'))
    OR (k.q IS NOT NULL AND g.t = 'c' AND length(regexp_replace(split_part(k.q, ',', 1), '[^0-9]', '', 'g')) = 8
        AND g.gp = regexp_replace(split_part(k.q, ',', 1), '[^0-9]', '', 'g')
        AND g.gc = regexp_replace(upper(regexp_replace(coalesce(split_part(k.q, ',', 2), ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'))),
firsts AS (
  SELECT a.id, arg_min(a.plat, a.step) AS plat, arg_min(a.plon, a.step) AS plon
  FROM answered a WHERE a.plat IS NOT NULL AND a.plon IS NOT NULL GROUP BY a.id)
SELECT c.id, c.cnpj, c.razao_social, c.nome_fantasia, c.cnae_principal, c.descricao_cnae, c.cidade, c.uf, c.bairro,
       c.logradouro, c.numero, c.cep, c.telefone, c.email,
       CASE WHEN f.id IS NOT NULL THEN f.plat ELSE c.latitude END AS latitude,
       CASE WHEN f.id IS NOT NULL THEN f.plon ELSE c.longitude END AS longitude,
       CASE WHEN f.id IS NOT NULL THEN 'exato' ELSE c.geocoding_nivel END AS geocoding_nivel,
       CASE WHEN f.id IS NOT NULL THEN 'gazetteer' ELSE c.geocoding_origem END AS geocoding_origem,
       CASE WHEN f.id IS NOT NULL THEN TIMESTAMP '2026-06-01 00:00:00' ELSE c.geocoding_atualizado_em END AS geocoding_atualizado_em
FROM casc c LEFT JOIN firsts f ON c.id = f.id
