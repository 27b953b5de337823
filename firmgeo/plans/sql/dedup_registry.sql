-- Highest id per non-NULL cnpj, plus every row without a key.
SELECT * FROM registry r
WHERE r.cnpj IS NULL OR r.id = (SELECT max(id) FROM registry x WHERE x.cnpj = r.cnpj)
