-- Rows and located rows per precision level and origin, with the approximate flag.
SELECT geocoding_nivel, geocoding_origem, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       coalesce(lower(geocoding_nivel) IN ('cep', 'bairro', 'cidade', 'temporario'), false) AS approximate
FROM registry GROUP BY geocoding_nivel, geocoding_origem
