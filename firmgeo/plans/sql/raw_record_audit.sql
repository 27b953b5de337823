-- Per raw archive: records, short, long, kept, distinct padded keys among kept rows and repeats.
WITH a AS (
  SELECT release, file_name, n_fields, 30 AS width, regexp_replace(coalesce(cnpj_basico, ''), '[^0-9]', '', 'g') AS d FROM establishment_records
  UNION ALL
  SELECT release, file_name, n_fields, 7 AS width, regexp_replace(coalesce(cnpj_basico, ''), '[^0-9]', '', 'g') AS d FROM company_records),
g AS (
  SELECT release, file_name, count(*) AS records,
         count(*) FILTER (WHERE n_fields < width) AS short,
         count(*) FILTER (WHERE n_fields > width) AS long,
         count(*) FILTER (WHERE n_fields >= width) AS kept,
         count(DISTINCT CASE WHEN n_fields >= width THEN (CASE WHEN length(d) >= 8 THEN d ELSE lpad(d, 8, '0') END) END) AS keys
  FROM a GROUP BY release, file_name)
SELECT *, kept - keys AS repeated_keys FROM g
