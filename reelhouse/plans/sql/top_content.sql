-- needs: silver_content silver_content_genres silver_content_artists silver_sessions
WITH g AS (
  SELECT raw_catalog_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres, count(*) AS n
  FROM silver_content_genres GROUP BY raw_catalog_id
), a AS (
  SELECT raw_catalog_id, count(*) AS n FROM silver_content_artists GROUP BY raw_catalog_id
), s AS (
  SELECT raw_catalog_id, count(*) AS views, count(DISTINCT email) AS viewers,
         CAST(CASE WHEN count(watched_pct) > 0 THEN sign(sum(watched_pct)) * ((2 * abs(CAST(sum(watched_pct) * 100 AS HUGEINT)) + count(watched_pct)) // (2 * count(watched_pct))) / 100 END AS DECIMAL(5,2)) AS avg_pct, sum(duration_seconds) AS secs
  FROM silver_sessions GROUP BY raw_catalog_id
), r AS (
  SELECT c.raw_catalog_id, c.title, c.content_type, g.genres, s.views, s.viewers, s.avg_pct,
         s.secs * (greatest(coalesce(g.n, 0), 1) * greatest(coalesce(a.n, 0), 1)) AS secs
  FROM silver_content c JOIN s ON s.raw_catalog_id = c.raw_catalog_id
  LEFT JOIN g ON g.raw_catalog_id = c.raw_catalog_id
  LEFT JOIN a ON a.raw_catalog_id = c.raw_catalog_id
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, viewers DESC, raw_catalog_id) AS INTEGER) AS rank,
       raw_catalog_id, title, content_type, genres, views AS total_views, viewers AS unique_viewers,
       avg_pct AS avg_completion_rate, CAST(sign(secs) * ((2 * abs(CAST((secs) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS total_watch_hours
FROM r ORDER BY rank LIMIT 10
