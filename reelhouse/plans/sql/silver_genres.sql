-- needs:
SELECT DISTINCT trim(g, ' ') AS genre_name, CAST(NULL AS VARCHAR) AS parent_genre_name
FROM (SELECT unnest(string_split(genero, ',')) AS g FROM raw_catalog_data WHERE genero IS NOT NULL)
WHERE trim(g, ' ') <> ''
