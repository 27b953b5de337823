-- Per located point of the target cities: its position at 5 places (exact half-up) and how many points share it.
WITH p AS (
  SELECT id, latitude, longitude FROM registry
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
            / 100000.0 AS lon5 FROM lon5_3)
SELECT id, lat5, lon5, count(*) OVER (PARTITION BY lat5, lon5) AS shared,
       count(*) OVER (PARTITION BY lat5, lon5) > 1 AS collides
FROM lon5_4
