-- Display class of each registry row's precision level.
SELECT id,
       CASE WHEN coalesce(geocoding_nivel, '') = '' THEN 'desconhecido' ELSE lower(geocoding_nivel) END AS nivel,
       CASE lower(geocoding_nivel)
         WHEN 'exato' THEN 'Exato'
         WHEN 'mesmo_endereco' THEN 'Mesmo endereço'
         WHEN 'cep' THEN 'Aproximado por CEP'
         WHEN 'bairro' THEN 'Aproximado por bairro'
         WHEN 'cidade' THEN 'Centro da cidade'
         WHEN 'temporario' THEN 'Localização aproximada'
         WHEN 'legado' THEN 'Geocodificado'
         ELSE 'Sem classificação' END AS label,
       coalesce(lower(geocoding_nivel) IN ('cep', 'bairro', 'cidade', 'temporario'), false) AS approximate
FROM registry
