-- needs: silver_users silver_content silver_sessions attribute_impressions
SELECT 'Total Usuarios' AS metric, CAST(count(*) AS VARCHAR) AS value FROM silver_users
UNION ALL SELECT 'Total Contenido', CAST(count(*) AS VARCHAR) FROM silver_content
UNION ALL SELECT 'Total Sesiones Streaming', CAST(count(*) AS VARCHAR) FROM silver_sessions
UNION ALL SELECT 'Total Impresiones Publicidad', CAST(count(*) AS VARCHAR) FROM attribute_impressions
UNION ALL SELECT 'Total Playlists', CAST(count(*) AS VARCHAR) FROM playlists
