-- Share of each sector's establishments still open after each year, from the latest release.
WITH latest AS (
  SELECT max(release) AS release FROM establishment_records
), one AS (
  SELECT * FROM establishment_records WHERE release = (SELECT release FROM latest) AND n_fields >= 30
  QUALIFY row_number() OVER (PARTITION BY lpad(regexp_replace(cnpj_basico, '[^0-9]', '', 'g'), 8, '0'),
    lpad(regexp_replace(coalesce(cnpj_ordem, ''), '[^0-9]', '', 'g'), 4, '0'),
    lpad(regexp_replace(coalesce(cnpj_dv, ''), '[^0-9]', '', 'g'), 2, '0') ORDER BY file_name, record_no) = 1
), spans AS (
  SELECT substr(trim(cnae_principal), 1, 2) AS sector,
         lpad(regexp_replace(coalesce(situacao_cadastral, ''), '[^0-9]', '', 'g'), 2, '0') = '08' AS closed,
         CASE WHEN length(trim(data_inicio_atividade)) = 8 THEN try_strptime(trim(data_inicio_atividade), '%Y%m%d')::DATE END AS first_day,
         CASE WHEN NOT closed THEN ((SELECT release FROM latest) || '-01')::DATE
              WHEN length(trim(data_situacao_cadastral)) = 8 THEN try_strptime(trim(data_situacao_cadastral), '%Y%m%d')::DATE END AS last_day
  FROM one
), ages AS (
  SELECT sector, closed, year(last_day) - year(first_day) - (strftime(last_day, '%m%d') < strftime(first_day, '%m%d'))::INT AS age
  FROM spans WHERE sector <> '' AND first_day <= last_day
), years AS (
  SELECT sector, unnest(range(0, max(age) + 1))::INT AS year FROM ages GROUP BY sector
), life AS (
  SELECT y.sector, y.year, count(*) AS at_risk, count(*) FILTER (closed AND age = y.year) AS closed
  FROM years y JOIN ages a ON a.sector = y.sector AND a.age >= y.year GROUP BY ALL
)
SELECT sector, year, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY sector ORDER BY year ROWS UNBOUNDED PRECEDING) AS survival
FROM life
