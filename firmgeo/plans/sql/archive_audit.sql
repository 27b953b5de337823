-- Every listed .zip path marked empty, not_zip or valid.
SELECT path, regexp_extract(path, '^[^/]*/([^/]*)/', 1) AS release, length,
       CASE WHEN length = 0 THEN 'empty'
            WHEN lower(coalesce(magic, '')) <> '504b0304' THEN 'not_zip'
            ELSE 'valid' END AS status
FROM landing_files WHERE lower(path) LIKE '%.zip'
