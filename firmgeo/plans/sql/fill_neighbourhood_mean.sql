-- Pending rows of the target cities take the mean point of at least 3 located rows in the same city, state and neighbourhood.
WITH r AS (
  SELECT *, upper(trim(coalesce(bairro, ''))) AS k_b,
         (latitude IS NULL OR longitude IS NULL) AS is_pending
  FROM registry),
donors AS (
  SELECT cidade, uf, k_b, avg(latitude) AS dlat, avg(longitude) AS dlon
  FROM r WHERE NOT is_pending AND k_b <> ''
  GROUP BY cidade, uf, k_b HAVING count(*) >= 3),
j AS (
  SELECT r.*, d.dlat, d.dlon,
         (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_b <> '' AND d.dlat IS NOT NULL) AS hit
  FROM r LEFT JOIN donors d ON r.cidade = d.cidade AND r.uf = d.uf AND r.k_b = d.k_b)
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email,
       CASE WHEN hit THEN dlat ELSE latitude END AS latitude,
       CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
       CASE WHEN hit THEN 'bairro' ELSE geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
       CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
FROM j
