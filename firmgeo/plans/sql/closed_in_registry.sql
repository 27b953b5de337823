-- Registry rows whose key has no record in the latest release, or whose record is not active.
WITH e AS (
  SELECT *, regexp_replace(coalesce(cnpj_basico, ''), '[^0-9]', '', 'g') AS d1, regexp_replace(coalesce(cnpj_ordem, ''), '[^0-9]', '', 'g') AS d2,
         regexp_replace(coalesce(cnpj_dv, ''), '[^0-9]', '', 'g') AS d3
  FROM establishment_records
  WHERE release = (SELECT max(release) FROM establishment_records) AND n_fields >= 30),
k AS (
  SELECT (CASE WHEN length(d1) >= 8 THEN d1 ELSE lpad(d1, 8, '0') END)
         || (CASE WHEN length(d2) >= 4 THEN d2 ELSE lpad(d2, 4, '0') END)
         || (CASE WHEN length(d3) >= 2 THEN d3 ELSE lpad(d3, 2, '0') END) AS cnpj,
         file_name, record_no, situacao_cadastral
  FROM e),
f AS (
  SELECT cnpj, trim(situacao_cadastral) AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY file_name, record_no) AS rn FROM k) WHERE rn = 1)
SELECT r.id, r.cnpj, f.status
FROM registry r LEFT JOIN f ON r.cnpj = f.cnpj
WHERE r.cnpj IS NOT NULL AND (f.status IS NULL OR f.status <> '02')
