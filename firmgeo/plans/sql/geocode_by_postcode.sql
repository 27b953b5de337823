-- Postcode geocoding after the default cascade: one gazetteer answer per unseeded postcode serves its pending rows, then neighbourhood means and city centres.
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
cr AS (SELECT *, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS pc FROM casc),
items0 AS (
  SELECT cidade, pc, min(id) AS id FROM cr
  WHERE (latitude IS NULL OR longitude IS NULL) AND cidade IN (SELECT cidade FROM city_centres) AND pc <> ''
  GROUP BY cidade, pc),
seeded AS (SELECT DISTINCT cidade, pc FROM cr WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND pc <> ''),
items AS (
  SELECT i.id, i.cidade, cr.uf, i.pc AS cep, cr.logradouro
  FROM items0 i JOIN cr ON cr.id = i.id
  WHERE NOT EXISTS (SELECT 1 FROM seeded s WHERE s.cidade = i.cidade AND s.pc = i.pc)
  ORDER BY i.id LIMIT 500),
preq AS (
  SELECT id, 1 AS step, logradouro AS street, cidade AS city, uf AS state, 'Brasil' AS country, cep AS postalcode,
         CAST(NULL AS VARCHAR) AS q FROM items WHERE coalesce(logradouro, '') <> ''
  UNION ALL
  SELECT id, 2, NULL, NULL, NULL, NULL, NULL, substr(cep, 1, 5) || '-' || substr(cep, 6) || ', ' || cidade || ', ' || uf || ', Brasil' FROM items
  UNION ALL
  SELECT id, 3, NULL, NULL, NULL, NULL, NULL, cep || ', ' || cidade || ', ' || uf || ', Brasil' FROM items),
keyed AS (
  SELECT *, regexp_replace(upper(regexp_replace(
         '{"consulta": ' ||
         CASE WHEN q IS NOT NULL THEN '{"q": ' || CAST(to_json(q) AS VARCHAR) || '}'
              ELSE '{"city": ' || CAST(to_json(city) AS VARCHAR) || ', "country": ' || CAST(to_json(country) AS VARCHAR)
                   || ', "postalcode": ' || coalesce(CAST(to_json(postalcode) AS VARCHAR), 'null')
                   || ', "state": ' || CAST(to_json(state) AS VARCHAR) || ', "street": ' || CAST(to_json(street) AS VARCHAR) || '}'
         END || ', "provider": "gazetteer"}', '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS cache_key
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
    ON (k.q IS NULL AND g.t = 's' AND g.gc = k.city AND g.gs = k.street)
    OR (k.q IS NOT NULL AND g.t = 'c' AND length(regexp_replace(split_part(k.q, ',', 1), '[^0-9]', '', 'g')) = 8
        AND g.gp = regexp_replace(split_part(k.q, ',', 1), '[^0-9]', '', 'g')
        AND g.gc = regexp_replace(upper(regexp_replace(coalesce(split_part(k.q, ',', 2), ''), '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'))),
firsts AS (
  SELECT a.id, arg_min(a.plat, a.step) AS plat, arg_min(a.plon, a.step) AS plon
  FROM answered a WHERE a.plat IS NOT NULL AND a.plon IS NOT NULL GROUP BY a.id),
points AS (SELECT i.cidade, i.cep, f.plat, f.plon FROM firsts f JOIN items i ON f.id = i.id),
p1 AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro, logradouro, numero, cep, telefone, email,
         CASE WHEN hit THEN plat ELSE latitude END AS latitude, CASE WHEN hit THEN plon ELSE longitude END AS longitude,
         CASE WHEN hit THEN 'cep' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN hit THEN 'gazetteer_cep' ELSE geocoding_origem END AS geocoding_origem,
         CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
  FROM (SELECT cr.*, pt.plat, pt.plon,
               ((cr.latitude IS NULL OR cr.longitude IS NULL) AND cr.cidade IN (SELECT cidade FROM city_centres)
                AND pt.plat IS NOT NULL) AS hit
        FROM cr LEFT JOIN points pt ON cr.cidade = pt.cidade AND cr.pc = pt.cep AND cr.pc <> '')),
n_k AS (SELECT *, upper(trim(coalesce(bairro, ''))) AS k_b, (latitude IS NULL OR longitude IS NULL) AS is_pending FROM p1),
n_d AS (
  SELECT cidade, uf, k_b, avg(latitude) AS dlat, avg(longitude) AS dlon FROM n_k
  WHERE NOT is_pending AND k_b <> '' GROUP BY cidade, uf, k_b HAVING count(*) >= 3),
p2 AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro, logradouro, numero, cep, telefone, email,
         CASE WHEN hit THEN dlat ELSE latitude END AS latitude, CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
         CASE WHEN hit THEN 'bairro' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
         CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
  FROM (SELECT r.*, d.dlat, d.dlon,
               (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_b <> '' AND d.dlat IS NOT NULL) AS hit
        FROM n_k r LEFT JOIN n_d d ON r.cidade = d.cidade AND r.uf = d.uf AND r.k_b = d.k_b))
SELECT p2.id, p2.cnpj, p2.razao_social, p2.nome_fantasia, p2.cnae_principal, p2.descricao_cnae, p2.cidade, p2.uf, p2.bairro,
       p2.logradouro, p2.numero, p2.cep, p2.telefone, p2.email,
       CASE WHEN hit THEN c.latitude ELSE p2.latitude END AS latitude,
       CASE WHEN hit THEN c.longitude ELSE p2.longitude END AS longitude,
       CASE WHEN hit THEN 'cidade' ELSE p2.geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'banco' ELSE p2.geocoding_origem END AS geocoding_origem,
       CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE p2.geocoding_atualizado_em END AS geocoding_atualizado_em
FROM (SELECT p2.*, (p2.latitude IS NULL OR p2.longitude IS NULL) AND c.cidade IS NOT NULL AS hit
      FROM p2 LEFT JOIN city_centres c ON p2.cidade = c.cidade) p2
LEFT JOIN city_centres c ON p2.cidade = c.cidade
