-- needs: silver_content silver_content_genres
SELECT raw_catalog_id, source_content_id, title, content_type, release_year
FROM silver_content c
WHERE NOT EXISTS (SELECT 1 FROM silver_content_genres g WHERE g.raw_catalog_id = c.raw_catalog_id)
