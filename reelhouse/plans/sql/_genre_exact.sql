-- needs: silver_content_genres silver_content silver_sessions
SELECT g.genre_name, c.content_type, count(DISTINCT g.raw_catalog_id) AS total_content_items,
       count(s.raw_log_id) AS total_views, count(DISTINCT s.email) AS unique_viewers,
       sum(s.duration_seconds) AS secs, CAST(CASE WHEN count(s.watched_pct) > 0 THEN sign(sum(s.watched_pct)) * ((2 * abs(CAST(sum(s.watched_pct) * 100 AS HUGEINT)) + count(s.watched_pct)) // (2 * count(s.watched_pct))) / 100 END AS DECIMAL(5,2)) AS avg_completion_rate
FROM silver_content_genres g
JOIN silver_content c ON c.raw_catalog_id = g.raw_catalog_id
LEFT JOIN silver_sessions s ON s.raw_catalog_id = g.raw_catalog_id
GROUP BY g.genre_name, c.content_type
