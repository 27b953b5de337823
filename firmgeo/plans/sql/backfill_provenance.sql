-- Located rows without a level become legado / anterior; everything else is copied.
SELECT id, cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email, latitude, longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(geocoding_nivel, '') = ''
            THEN 'legado' ELSE geocoding_nivel END AS geocoding_nivel,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(geocoding_nivel, '') = ''
            THEN 'anterior' ELSE geocoding_origem END AS geocoding_origem,
       geocoding_atualizado_em
FROM registry
