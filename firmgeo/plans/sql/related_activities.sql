-- For each activity the ten others that most often stand in the same active establishments of the latest release.
WITH kept AS (
  SELECT lpad(regexp_replace(cnpj_basico, '[^0-9]', '', 'g'), 8, '0') || lpad(regexp_replace(coalesce(cnpj_ordem, ''), '[^0-9]', '', 'g'), 4, '0')
           || lpad(regexp_replace(coalesce(cnpj_dv, ''), '[^0-9]', '', 'g'), 2, '0') AS cnpj,
         coalesce(cnae_principal, '') || ',' || coalesce(cnae_secundaria, '') AS listed, file_name, record_no
  FROM establishment_records
  WHERE release = (SELECT max(release) FROM establishment_records) AND n_fields >= 30 AND trim(situacao_cadastral) = '02'
), one AS (
  SELECT cnpj, listed FROM kept QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY file_name, record_no) = 1
), codes AS (
  SELECT DISTINCT cnpj, trim(code) AS code FROM (SELECT cnpj, unnest(string_split(listed, ',')) AS code FROM one) WHERE trim(code) <> ''
), sizes AS (
  SELECT code, count(*) AS n FROM codes GROUP BY code
), pairs AS (
  SELECT a.code AS activity, b.code AS related, count(*) AS both_n FROM codes a JOIN codes b ON a.cnpj = b.cnpj AND a.code <> b.code GROUP BY ALL
), ranked AS (
  SELECT activity, related, both_n, both_n / (x.n + y.n - both_n) AS similarity,
         row_number() OVER (PARTITION BY activity ORDER BY both_n / (x.n + y.n - both_n) DESC, both_n DESC, related) AS rank
  FROM pairs JOIN sizes x ON x.code = activity JOIN sizes y ON y.code = related
), names AS (
  SELECT trim(codigo) AS code, nullif(arg_max(trim(descricao), record_no), '') AS descricao FROM activity_codes GROUP BY 1
)
SELECT activity, rank::INT AS rank, related, descricao, both_n AS "both", similarity
FROM ranked LEFT JOIN names ON code = related WHERE rank <= 10
