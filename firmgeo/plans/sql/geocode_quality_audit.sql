-- Rows with exactly one coordinate, or a point outside the default region box.
SELECT id, cnpj, cidade, latitude, longitude, geocoding_nivel,
       CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'one_coordinate' ELSE 'outside_box' END AS problem
FROM registry
WHERE (latitude IS NULL) <> (longitude IS NULL)
   OR (latitude IS NOT NULL AND longitude IS NOT NULL
       AND NOT (latitude BETWEEN -24.40 AND -23.90 AND longitude BETWEEN -50.95 AND -50.35))
