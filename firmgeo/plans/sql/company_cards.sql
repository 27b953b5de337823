-- Detail card of every registry company: masked key, display name, one-line address and two map links.
WITH r AS (
  SELECT *, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS d,
         concat_ws(', ', nullif(logradouro, ''), nullif(numero, ''), nullif(bairro, ''), nullif(cidade, ''),
                   nullif(uf, ''), nullif(cep, '')) AS address
  FROM registry),
e AS (
  SELECT *, CASE WHEN length(d) >= 14 THEN d ELSE lpad(d, 14, '0') END AS padded,
         replace(replace(replace(replace(replace(url_encode(address), '%21', '!'), '%27', ''''), '%28', '('),
                 '%29', ')'), '%2A', '*') AS enc,
         CAST(latitude AS VARCHAR) AS lat, CAST(longitude AS VARCHAR) AS lon
  FROM r)
SELECT id, cnpj,
       CASE WHEN coalesce(cnpj, '') = '' THEN ''
            WHEN length(padded) = 14 THEN substr(padded, 1, 2) || '.' || substr(padded, 3, 3) || '.' || substr(padded, 6, 3)
                 || '/' || substr(padded, 9, 4) || '-' || substr(padded, 13, 2)
            ELSE padded END AS masked,
       CASE WHEN coalesce(nome_fantasia, '') <> '' THEN nome_fantasia
            WHEN coalesce(razao_social, '') <> '' THEN razao_social ELSE 'Empresa sem nome' END AS name,
       address,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'https://www.google.com/maps?q=' || lat || ',' || lon
            ELSE 'https://www.google.com/maps/search/' || enc END AS maps_url,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN 'https://www.openstreetmap.org/?mlat=' || lat || '&mlon=' || lon || '#map=18/' || lat || '/' || lon
            ELSE 'https://www.openstreetmap.org/search?query=' || enc END AS osm_url
FROM e
