-- needs:
WITH names AS (
  SELECT DISTINCT trim(x, ' ') AS artist_name
  FROM (SELECT unnest(string_split(director_artista, ',')) AS x FROM raw_catalog_data WHERE director_artista IS NOT NULL)
  WHERE trim(x, ' ') <> ''
)
SELECT n.artist_name,
  CASE WHEN EXISTS (SELECT 1 FROM raw_catalog_data v WHERE v.tipo = 'video'
                    AND v.director_artista LIKE '%' || replace(n.artist_name, '\', '\\') || '%' ESCAPE '\')
       THEN 'director' ELSE 'artista' END AS role_type
FROM names n
