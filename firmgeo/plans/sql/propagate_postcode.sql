-- Pending rows of the target cities take the gazetteer's postcode point (lowest place_id per city and postcode).
WITH h AS (
  SELECT cidade, cep, arg_min(latitude, place_id) AS hlat, arg_min(longitude, place_id) AS hlon
  FROM gazetteer WHERE kind = 'cep' GROUP BY cidade, cep),
j AS (
  SELECT r.*, h.hlat, h.hlon,
         ((r.latitude IS NULL OR r.longitude IS NULL) AND r.cidade IN (SELECT cidade FROM city_centres)
          AND h.hlat IS NOT NULL) AS hit
  FROM registry r LEFT JOIN h
    ON r.cidade = h.cidade AND regexp_replace(coalesce(r.cep, ''), '[^0-9]', '', 'g') = h.cep
   AND regexp_replace(coalesce(r.cep, ''), '[^0-9]', '', 'g') <> '')
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email,
       CASE WHEN hit THEN hlat ELSE latitude END AS latitude,
       CASE WHEN hit THEN hlon ELSE longitude END AS longitude,
       CASE WHEN hit THEN 'cep' ELSE geocoding_nivel END AS geocoding_nivel,
       CASE WHEN hit THEN 'gazetteer_cep' ELSE geocoding_origem END AS geocoding_origem,
       CASE WHEN hit THEN TIMESTAMP '2026-06-01 00:00:00' ELSE geocoding_atualizado_em END AS geocoding_atualizado_em
FROM j
