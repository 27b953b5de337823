-- The stored table read back for state PR, the first target city and activity codes starting with 4.
SELECT * FROM registry
WHERE uf = 'PR' AND cidade = (SELECT cidade FROM city_centres LIMIT 1) AND starts_with(cnae_principal, '4')
