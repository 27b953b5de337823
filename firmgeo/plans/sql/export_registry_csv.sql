-- The 15 extract columns as read back from the exported CSV; NULL and '' both survive.
SELECT cnpj, razao_social, nome_fantasia, cnae_principal, descricao_cnae, cidade, uf, bairro,
       logradouro, numero, cep, telefone, email, latitude, longitude
FROM registry
