-- Each non-empty activity code with the description of its highest-id row.
SELECT cnae_principal, descricao, cnae_principal || ' - ' || descricao AS option
FROM (SELECT cnae_principal, arg_max(coalesce(descricao_cnae, ''), id) AS descricao
      FROM registry WHERE coalesce(cnae_principal, '') <> '' GROUP BY cnae_principal)
