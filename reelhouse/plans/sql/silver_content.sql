-- needs: cleanse_durations
SELECT c.raw_catalog_id, c.content_id AS source_content_id, trim(c.titulo, ' ') AS title,
       lower(trim(c.tipo, ' ')) AS content_type,
       CAST(nullif(trim(c.anio, ' '), '') AS INTEGER) AS release_year,
       CAST(d.duration_minutes AS DECIMAL(10,2)) AS duration_minutes,
       trim(c.descripcion, ' ') AS description
FROM raw_catalog_data c JOIN cleanse_durations d USING (raw_catalog_id)
WHERE c.content_id IS NOT NULL AND c.titulo IS NOT NULL AND c.tipo IS NOT NULL
  AND (nullif(trim(c.anio, ' '), '') IS NULL OR regexp_matches(trim(c.anio, ' '), '^[+-]?[0-9]+$'))
