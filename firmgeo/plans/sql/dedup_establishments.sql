-- Active target-city establishment records of the latest release, one per key, first archive winning.
WITH m AS (SELECT trim(codigo) AS code, arg_max(upper(trim(descricao)), record_no) AS name
           FROM municipality_codes GROUP BY 1),
t AS (SELECT code FROM m WHERE name IN (SELECT cidade FROM city_centres)),
e AS (
  SELECT *, regexp_replace(coalesce(cnpj_basico, ''), '[^0-9]', '', 'g') AS d1, regexp_replace(coalesce(cnpj_ordem, ''), '[^0-9]', '', 'g') AS d2,
         regexp_replace(coalesce(cnpj_dv, ''), '[^0-9]', '', 'g') AS d3
  FROM establishment_records
  WHERE release = (SELECT max(release) FROM establishment_records) AND n_fields >= 30
    AND upper(trim(uf)) = 'PR' AND trim(municipio) IN (SELECT code FROM t) AND trim(situacao_cadastral) = '02'),
k AS (
  SELECT *, (CASE WHEN length(d1) >= 8 THEN d1 ELSE lpad(d1, 8, '0') END)
         || (CASE WHEN length(d2) >= 4 THEN d2 ELSE lpad(d2, 4, '0') END)
         || (CASE WHEN length(d3) >= 2 THEN d3 ELSE lpad(d3, 2, '0') END) AS cnpj
  FROM e)
SELECT cnpj, file_name, record_no FROM (
  SELECT cnpj, file_name, record_no, row_number() OVER (PARTITION BY cnpj ORDER BY file_name, record_no) AS rn FROM k)
WHERE rn = 1
