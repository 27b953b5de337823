-- The cascade with every fill: backfill, same address, postcode mean (2 donors), neighbourhood mean (3), city centre.
WITH b AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro, logradouro, numero, cep, telefone, email, latitude, longitude,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(geocoding_nivel, '') = ''
              THEN 'legado' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(geocoding_nivel, '') = ''
              THEN 'anterior' ELSE geocoding_origem END AS geocoding_origem,
         geocoding_atualizado_em
  FROM registry),
s1_k AS (
  SELECT *, cidade AS k_city, uf AS k_uf, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS k_cep, upper(trim(coalesce(logradouro, ''))) AS k_st, upper(trim(coalesce(numero, ''))) AS k_no, (latitude IS NULL OR longitude IS NULL) AS is_pending FROM b),
s1_d AS (
  SELECT k_city, k_uf, k_cep, k_st, k_no, min(latitude) AS dlat, min(longitude) AS dlon
  FROM s1_k WHERE NOT is_pending AND k_st <> '' AND k_no <> ''
  GROUP BY k_city, k_uf, k_cep, k_st, k_no),
s1 AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro, logradouro, numero, cep, telefone, email,
         CASE WHEN hit THEN dlat ELSE latitude END AS latitude,
         CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
         CASE WHEN hit THEN 'mesmo_endereco' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
         CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
  FROM (SELECT r.*, d.dlat, d.dlon,
               (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_st <> '' AND r.k_no <> ''
                AND d.dlat IS NOT NULL) AS hit
        FROM s1_k r LEFT JOIN s1_d d ON r.k_city = d.k_city AND r.k_uf = d.k_uf AND r.k_cep = d.k_cep AND r.k_st = d.k_st AND r.k_no = d.k_no)),
s2_k AS (
  SELECT *, cidade AS k_city, uf AS k_uf, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS k_cep, (latitude IS NULL OR longitude IS NULL) AS is_pending FROM s1),
s2_d AS (
  SELECT k_city, k_uf, k_cep, avg(latitude) AS dlat, avg(longitude) AS dlon
  FROM s2_k WHERE NOT is_pending AND k_cep <> ''
  GROUP BY k_city, k_uf, k_cep HAVING count(*) >= 2),
s2 AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro, logradouro, numero, cep, telefone, email,
         CASE WHEN hit THEN dlat ELSE latitude END AS latitude,
         CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
         CASE WHEN hit THEN 'cep' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
         CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
  FROM (SELECT r.*, d.dlat, d.dlon,
               (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_cep <> ''
                AND d.dlat IS NOT NULL) AS hit
        FROM s2_k r LEFT JOIN s2_d d ON r.k_city = d.k_city AND r.k_uf = d.k_uf AND r.k_cep = d.k_cep)),
s3_k AS (
  SELECT *, cidade AS k_city, uf AS k_uf, upper(trim(coalesce(bairro, ''))) AS k_b, (latitude IS NULL OR longitude IS NULL) AS is_pending FROM s2),
s3_d AS (
  SELECT k_city, k_uf, k_b, avg(latitude) AS dlat, avg(longitude) AS dlon
  FROM s3_k WHERE NOT is_pending AND k_b <> ''
  GROUP BY k_city, k_uf, k_b HAVING count(*) >= 3),
s3 AS (
  SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro, logradouro, numero, cep, telefone, email,
         CASE WHEN hit THEN dlat ELSE latitude END AS latitude,
         CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
         CASE WHEN hit THEN 'bairro' ELSE geocoding_nivel END AS geocoding_nivel,
         CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
         CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
  FROM (SELECT r.*, d.dlat, d.dlon,
               (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_b <> ''
                AND d.dlat IS NOT NULL) AS hit
        FROM s3_k r LEFT JOIN s3_d d ON r.k_city = d.k_city AND r.k_uf = d.k_uf AND r.k_b = d.k_b)),
s4 AS (
  SELECT s3.id, s3.cnpj, s3.razao_social, s3.nome_fantasia, s3.cnae_principal, s3.descricao_cnae, s3.cidade, s3.uf, s3.bairro, s3.logradouro, s3.numero, s3.cep, s3.telefone, s3.email,
         CASE WHEN hit THEN c.latitude ELSE s3.latitude END AS latitude,
         CASE WHEN hit THEN c.longitude ELSE s3.longitude END AS longitude,
         CASE WHEN hit THEN 'cidade' ELSE s3.geocoding_nivel END AS geocoding_nivel,
         CASE WHEN hit THEN 'banco' ELSE s3.geocoding_origem END AS geocoding_origem,
         CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE s3.geocoding_atualizado_em END AS geocoding_atualizado_em
  FROM (SELECT s3.*, (s3.latitude IS NULL OR s3.longitude IS NULL) AND c.cidade IS NOT NULL AS hit FROM s3
        LEFT JOIN city_centres c ON s3.cidade = c.cidade) s3
  LEFT JOIN city_centres c ON s3.cidade = c.cidade)
SELECT * FROM s4
