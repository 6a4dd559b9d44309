-- needs: silver_content
SELECT DISTINCT sc.raw_catalog_id, a.artist_name, a.role_description
FROM silver_content sc
JOIN (SELECT content_id, trim(x, ' ') AS artist_name,
             CASE WHEN tipo = 'video' THEN 'Director' ELSE 'Artista' END AS role_description
      FROM (SELECT content_id, tipo, unnest(string_split(director_artista, ',')) AS x FROM raw_catalog_data
            WHERE director_artista IS NOT NULL AND content_id IS NOT NULL)
      WHERE trim(x, ' ') <> '') a ON a.content_id = sc.source_content_id
