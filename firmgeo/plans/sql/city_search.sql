-- The first 500 companies of the first target city in state PR, by key.
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email, latitude, longitude, geocoding_nivel, geocoding_origem,
       CAST(NULL AS DOUBLE) AS distancia_km
FROM registry
WHERE cidade = upper(trim(strip_accents((SELECT cidade FROM city_centres LIMIT 1)))) AND uf = 'PR'
ORDER BY cnpj NULLS LAST, id
LIMIT 500
