-- Display position of each located point of the target cities: approximate or stacked points move by a hashed offset.
WITH p AS (
  SELECT id, cnpj, razao_social, latitude, longitude,
         coalesce(lower(geocoding_nivel) IN ('cep', 'bairro', 'cidade', 'temporario'), false) AS approx
  FROM registry
  WHERE cidade IN (SELECT cidade FROM city_centres) AND latitude IS NOT NULL AND longitude IS NOT NULL),
lat5_1 AS (
  SELECT *, abs(latitude) * 100000.0 AS lat5_p, abs(latitude) * 134217729.0 AS lat5_t FROM p),
lat5_2 AS (
  SELECT *, lat5_t - (lat5_t - abs(latitude)) AS lat5_hi FROM lat5_1),
lat5_3 AS (
  SELECT *, (lat5_hi * 100000.0 - lat5_p) + (abs(latitude) - lat5_hi) * 100000.0 AS lat5_err,
         floor(lat5_p) AS lat5_f FROM lat5_2),
lat5_4 AS (
  SELECT *, sign(latitude) * (lat5_f + CASE WHEN (lat5_p - (lat5_f + 0.5)) + lat5_err >= 0 THEN 1 ELSE 0 END)
            / 100000.0 AS lat5 FROM lat5_3),
lon5_1 AS (
  SELECT *, abs(longitude) * 100000.0 AS lon5_p, abs(longitude) * 134217729.0 AS lon5_t FROM lat5_4),
lon5_2 AS (
  SELECT *, lon5_t - (lon5_t - abs(longitude)) AS lon5_hi FROM lon5_1),
lon5_3 AS (
  SELECT *, (lon5_hi * 100000.0 - lon5_p) + (abs(longitude) - lon5_hi) * 100000.0 AS lon5_err,
         floor(lon5_p) AS lon5_f FROM lon5_2),
lon5_4 AS (
  SELECT *, sign(longitude) * (lon5_f + CASE WHEN (lon5_p - (lon5_f + 0.5)) + lon5_err >= 0 THEN 1 ELSE 0 END)
            / 100000.0 AS lon5 FROM lon5_3),
n AS (SELECT *, count(*) OVER (PARTITION BY lat5, lon5) AS shared FROM lon5_4),
k AS (
  SELECT *, CASE WHEN coalesce(cnpj, '') <> '' THEN cnpj
                 WHEN coalesce(razao_social, '') <> '' THEN razao_social
                 ELSE CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) END AS hkey
  FROM n),
h AS (
  SELECT *, list_reduce(list_transform(string_split(hkey, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                        lambda acc, c: (acc * 31 + c) % 4294967296, CAST(0 AS BIGINT)) AS hu
  FROM k),
g AS (
  SELECT *, abs(CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END) AS ha FROM h),
r AS (
  SELECT *, (ha % 360) * pi() / 180 AS angle,
         least(0.006, (CASE WHEN approx THEN 0.0009 ELSE 0.00045 END) + (ha % 13) * 0.00016
                      + least(shared, 80) * 0.000025) AS rad,
         approx OR shared > 1 AS moved
  FROM g)
SELECT id, latitude, longitude,
       CASE WHEN moved THEN latitude + sin(angle) * rad ELSE latitude END AS display_latitude,
       CASE WHEN moved THEN longitude + cos(angle) * rad ELSE longitude END AS display_longitude,
       moved
FROM r
