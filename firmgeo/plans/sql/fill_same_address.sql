-- Pending rows of the target cities take min latitude / min longitude of located rows at the same address.
WITH r AS (
  SELECT *, regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS k_cep,
         upper(trim(coalesce(logradouro, ''))) AS k_st, upper(trim(coalesce(numero, ''))) AS k_no,
         (latitude IS NULL OR longitude IS NULL) AS is_pending
  FROM registry),
donors AS (
  SELECT cidade, uf, k_cep, k_st, k_no, min(latitude) AS dlat, min(longitude) AS dlon
  FROM r WHERE NOT is_pending AND k_st <> '' AND k_no <> ''
  GROUP BY cidade, uf, k_cep, k_st, k_no),
j AS (
  SELECT r.*, d.dlat, d.dlon,
         (r.is_pending AND r.cidade IN (SELECT cidade FROM city_centres) AND r.k_st <> '' AND r.k_no <> ''
          AND d.dlat IS NOT NULL) AS hit
  FROM r LEFT JOIN donors d
    ON r.cidade = d.cidade AND r.uf = d.uf AND r.k_cep = d.k_cep AND r.k_st = d.k_st AND r.k_no = d.k_no)
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email,
       CASE WHEN hit THEN dlat ELSE latitude END AS latitude,
       CASE WHEN hit THEN dlon ELSE longitude END AS longitude,
       CASE WHEN hit THEN 'mesmo_endereco' ELSE geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
       CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
FROM j
