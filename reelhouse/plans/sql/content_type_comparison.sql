-- needs: _genre_exact silver_content silver_content_genres silver_sessions
WITH summed AS (
  SELECT content_type, sum(total_content_items) AS total_items, sum(total_views) AS total_views,
         sum(unique_viewers) AS unique_viewers, CAST(sign(sum(secs)) * ((2 * abs(CAST((sum(secs)) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS total_hours,
         CAST(CASE WHEN count(avg_completion_rate) > 0 THEN sign(sum(avg_completion_rate)) * ((2 * abs(CAST(sum(avg_completion_rate) * 100 AS HUGEINT)) + count(avg_completion_rate)) // (2 * count(avg_completion_rate))) / 100 END AS DECIMAL(5,2)) AS avg_completion
  FROM _genre_exact GROUP BY content_type
), items AS (
  SELECT c.raw_catalog_id, c.content_type FROM silver_content c
  WHERE EXISTS (SELECT 1 FROM silver_content_genres g WHERE g.raw_catalog_id = c.raw_catalog_id)
), exact AS (
  SELECT i.content_type, count(DISTINCT i.raw_catalog_id) AS exact_items, count(s.raw_log_id) AS exact_views,
         count(DISTINCT s.email) AS exact_viewers
  FROM items i LEFT JOIN silver_sessions s ON s.raw_catalog_id = i.raw_catalog_id
  GROUP BY i.content_type
)
SELECT m.content_type, m.total_items, m.total_views, m.unique_viewers, m.total_hours, m.avg_completion,
       coalesce(e.exact_items, 0) AS exact_items, coalesce(e.exact_views, 0) AS exact_views,
       coalesce(e.exact_viewers, 0) AS exact_viewers
FROM summed m LEFT JOIN exact e ON e.content_type = m.content_type
