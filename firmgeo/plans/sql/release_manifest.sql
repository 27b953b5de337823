-- Archives of the latest YYYY-MM release routed by kind and numbered by name; empty if a kind is missing.
WITH p AS (
  SELECT path, regexp_extract(path, '^[^/]*/([^/]*)/', 1) AS release, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM landing_files),
v AS (SELECT max(release) AS r FROM p WHERE regexp_matches(release, '^[0-9]{4}-[0-9]{2}$')),
k AS (
  SELECT release, path, file_name,
         CASE WHEN lower(file_name) LIKE '%empresa%' THEN 'empresa'
              WHEN lower(file_name) LIKE '%estabelecimento%' THEN 'estabelecimento'
              WHEN lower(file_name) LIKE '%cnae%' THEN 'cnae'
              WHEN lower(file_name) LIKE '%municipio%' THEN 'municipio' END AS kind
  FROM p WHERE release = (SELECT r FROM v) AND lower(file_name) LIKE '%.zip'),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY file_name) AS INTEGER) AS seq FROM k WHERE kind IS NOT NULL)
SELECT release, path, file_name, kind, seq FROM s
WHERE (SELECT count(DISTINCT kind) FROM s) = 4
