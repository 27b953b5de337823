-- Registry rows whose point lies in the default region box, bounds inclusive.
SELECT * FROM registry
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -24.40 AND -23.90 AND longitude BETWEEN -50.95 AND -50.35
