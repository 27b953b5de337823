-- Latest release to the curated extract: active PR establishments of the target cities, one per key.
WITH m AS (SELECT trim(codigo) AS code, arg_max(upper(trim(descricao)), record_no) AS name
           FROM municipality_codes GROUP BY 1),
t AS (SELECT code, name FROM m WHERE name IN (SELECT cidade FROM city_centres)),
rel AS (SELECT max(release) AS r FROM establishment_records),
e AS (
  SELECT x.*, t.name AS city,
         regexp_replace(coalesce(cnpj_basico, ''), '[^0-9]', '', 'g') AS d1, regexp_replace(coalesce(cnpj_ordem, ''), '[^0-9]', '', 'g') AS d2,
         regexp_replace(coalesce(cnpj_dv, ''), '[^0-9]', '', 'g') AS d3
  FROM establishment_records x JOIN t ON trim(x.municipio) = t.code
  WHERE x.release = (SELECT r FROM rel) AND x.n_fields >= 30
    AND upper(trim(x.uf)) = 'PR' AND trim(x.situacao_cadastral) = '02'),
k AS (
  SELECT *, (CASE WHEN length(d1) >= 8 THEN d1 ELSE lpad(d1, 8, '0') END)
         || (CASE WHEN length(d2) >= 4 THEN d2 ELSE lpad(d2, 4, '0') END)
         || (CASE WHEN length(d3) >= 2 THEN d3 ELSE lpad(d3, 2, '0') END) AS cnpj,
         row_number() OVER (PARTITION BY (CASE WHEN length(d1) >= 8 THEN d1 ELSE lpad(d1, 8, '0') END)
                                       || (CASE WHEN length(d2) >= 4 THEN d2 ELSE lpad(d2, 4, '0') END)
                                       || (CASE WHEN length(d3) >= 2 THEN d3 ELSE lpad(d3, 2, '0') END)
                            ORDER BY file_name, record_no) AS rn
  FROM e),
w AS (SELECT * FROM k WHERE rn = 1),
co AS (
  SELECT trim(cnpj_basico) AS root, arg_max(trim(razao_social), (file_name, record_no)) AS razao_social
  FROM company_records WHERE release = (SELECT r FROM rel) AND n_fields >= 7 GROUP BY 1),
ac AS (SELECT trim(codigo) AS code, arg_max(trim(descricao), record_no) AS descricao FROM activity_codes GROUP BY 1),
o AS (
  SELECT w.cnpj, co.razao_social, trim(w.nome_fantasia) AS nome_fantasia, trim(w.cnae_principal) AS cnae_principal,
         ac.descricao AS descricao_cnae, w.city AS cidade, upper(trim(w.uf)) AS uf, trim(w.bairro) AS bairro,
         concat_ws(' ', nullif(trim(w.tipo_logradouro), ''), nullif(trim(w.logradouro), '')) AS logradouro,
         trim(w.numero) AS numero, regexp_replace(coalesce(w.cep, ''), '[^0-9]', '', 'g') AS cep,
         CASE WHEN regexp_replace(coalesce(w.ddd1, ''), '[^0-9]', '', 'g') <> ''
               AND regexp_replace(coalesce(w.telefone1, ''), '[^0-9]', '', 'g') <> ''
              THEN '(' || regexp_replace(w.ddd1, '[^0-9]', '', 'g') || ') ' || regexp_replace(w.telefone1, '[^0-9]', '', 'g')
              ELSE '' END AS telefone,
         lower(trim(w.email)) AS email
  FROM w LEFT JOIN co ON trim(w.cnpj_basico) = co.root LEFT JOIN ac ON trim(w.cnae_principal) = ac.code)
SELECT cnpj, nullif(razao_social, '') AS razao_social, nullif(nome_fantasia, '') AS nome_fantasia,
       nullif(cnae_principal, '') AS cnae_principal, nullif(descricao_cnae, '') AS descricao_cnae,
       nullif(cidade, '') AS cidade, nullif(uf, '') AS uf, nullif(bairro, '') AS bairro,
       nullif(logradouro, '') AS logradouro, nullif(numero, '') AS numero, nullif(cep, '') AS cep,
       nullif(telefone, '') AS telefone, nullif(email, '') AS email,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM o
