-- Pending rows of the target cities take their city's fixed centre.
WITH j AS (
  SELECT r.*, c.latitude AS clat, c.longitude AS clon,
         ((r.latitude IS NULL OR r.longitude IS NULL) AND c.cidade IS NOT NULL) AS hit
  FROM registry r LEFT JOIN city_centres c ON r.cidade = c.cidade)
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email,
       CASE WHEN hit THEN clat ELSE latitude END AS latitude,
       CASE WHEN hit THEN clon ELSE longitude END AS longitude,
       CASE WHEN hit THEN 'cidade' ELSE geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'banco' ELSE geocoding_origem END AS geocoding_origem,
       CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
FROM j
