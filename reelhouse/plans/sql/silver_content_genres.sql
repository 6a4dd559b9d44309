-- needs: silver_content
SELECT DISTINCT sc.raw_catalog_id, g.genre_name
FROM silver_content sc
JOIN (SELECT content_id, trim(x, ' ') AS genre_name
      FROM (SELECT content_id, unnest(string_split(genero, ',')) AS x FROM raw_catalog_data
            WHERE genero IS NOT NULL AND content_id IS NOT NULL)
      WHERE trim(x, ' ') <> '') g ON g.content_id = sc.source_content_id
