-- Brute force: for each located target-city row with an activity, other located rows of that activity within 1 km.
WITH p AS (
  SELECT id, cidade, cnae_principal, latitude, longitude,
         6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) AS n1
  FROM registry WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND cnae_principal IS NOT NULL),
x AS (
  SELECT id, cidade, cnae_principal,
         n1 * cos(radians(latitude)) * cos(radians(longitude)) AS x,
         n1 * cos(radians(latitude)) * sin(radians(longitude)) AS y,
         n1 * 0.9933056200098587 * sin(radians(latitude)) AS z
  FROM p),
pairs AS (
  SELECT a.id, 2 * 6371008.8 * asin(least(1.0, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2)
                                         / (2 * 6371008.8))) / 1000.0 AS dist
  FROM x a JOIN x b ON a.cnae_principal = b.cnae_principal AND a.id <> b.id
  WHERE a.cidade IN (SELECT cidade FROM city_centres))
SELECT t.id, t.cnae_principal,
       count(pr.dist) FILTER (WHERE pr.dist <= 1) AS same_activity,
       floor(min(pr.dist) FILTER (WHERE pr.dist <= 1) * 100 + 0.5) / 100 AS nearest_km
FROM x t LEFT JOIN pairs pr ON pr.id = t.id
WHERE t.cidade IN (SELECT cidade FROM city_centres)
GROUP BY t.id, t.cnae_principal
