-- Keys of the scope whose status changed between the two latest releases, or whose address changed while present in both.
WITH m AS (SELECT trim(codigo) AS code, arg_max(upper(trim(descricao)), record_no) AS name
           FROM municipality_codes GROUP BY 1),
t AS (SELECT code FROM m WHERE name IN (SELECT cidade FROM city_centres)),
rels AS (SELECT release, row_number() OVER (ORDER BY release DESC) AS k FROM (SELECT DISTINCT release FROM establishment_records)),
e AS (
  SELECT x.*, regexp_replace(coalesce(cnpj_basico, ''), '[^0-9]', '', 'g') AS d1,
         regexp_replace(coalesce(cnpj_ordem, ''), '[^0-9]', '', 'g') AS d2,
         regexp_replace(coalesce(cnpj_dv, ''), '[^0-9]', '', 'g') AS d3
  FROM establishment_records x
  WHERE n_fields >= 30 AND upper(trim(uf)) = 'PR' AND trim(municipio) IN (SELECT code FROM t)
    AND release IN (SELECT release FROM rels WHERE k <= 2)),
k AS (
  SELECT release, file_name, record_no, trim(situacao_cadastral) AS status,
         (CASE WHEN length(d1) >= 8 THEN d1 ELSE lpad(d1, 8, '0') END)
         || (CASE WHEN length(d2) >= 4 THEN d2 ELSE lpad(d2, 4, '0') END)
         || (CASE WHEN length(d3) >= 2 THEN d3 ELSE lpad(d3, 2, '0') END) AS cnpj,
         regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g') AS a_cep,
         concat_ws(' ', nullif(upper(trim(coalesce(tipo_logradouro, ''))), ''), nullif(upper(trim(coalesce(logradouro, ''))), '')) AS a_st,
         upper(trim(coalesce(numero, ''))) AS a_no
  FROM e),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY release, cnpj ORDER BY file_name, record_no) AS rn FROM k) WHERE rn = 1),
o AS (SELECT * FROM f WHERE release = (SELECT release FROM rels WHERE k = 2)),
n AS (SELECT * FROM f WHERE release = (SELECT release FROM rels WHERE k = 1)),
j AS (
  SELECT coalesce(o.cnpj, n.cnpj) AS cnpj, o.status AS status_old, n.status AS status_new,
         (o.cnpj IS NOT NULL AND n.cnpj IS NOT NULL
          AND (o.a_cep, o.a_st, o.a_no) IS DISTINCT FROM (n.a_cep, n.a_st, n.a_no)) AS moved
  FROM o FULL OUTER JOIN n ON o.cnpj = n.cnpj)
SELECT cnpj, status_old, status_new, moved FROM j
WHERE status_old IS DISTINCT FROM status_new OR moved
