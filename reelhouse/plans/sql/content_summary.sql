-- needs: silver_content silver_content_genres silver_content_artists silver_sessions
WITH g AS (
  SELECT raw_catalog_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres, count(*) AS n
  FROM silver_content_genres GROUP BY raw_catalog_id
), a AS (
  SELECT raw_catalog_id, string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artists, count(*) AS n
  FROM silver_content_artists GROUP BY raw_catalog_id
), s AS (
  SELECT raw_catalog_id, count(*) AS views, count(DISTINCT email) AS viewers,
         CAST(CASE WHEN count(watched_pct) > 0 THEN sign(sum(watched_pct)) * ((2 * abs(CAST(sum(watched_pct) * 100 AS HUGEINT)) + count(watched_pct)) // (2 * count(watched_pct))) / 100 END AS DECIMAL(5,2)) AS avg_pct, sum(duration_seconds) AS secs
  FROM silver_sessions GROUP BY raw_catalog_id
)
SELECT c.raw_catalog_id, c.title, c.content_type, c.release_year, c.duration_minutes, g.genres,
       a.artists AS artists_directors, coalesce(s.views, 0) AS total_views,
       coalesce(s.viewers, 0) AS unique_viewers, s.avg_pct AS avg_completion_rate,
       CAST(s.secs AS DOUBLE) / 60.0 * (greatest(coalesce(g.n, 0), 1) * greatest(coalesce(a.n, 0), 1))
         AS total_watch_time_minutes,
       CAST(s.secs AS DOUBLE) / 60.0 AS true_watch_time_minutes
FROM silver_content c
LEFT JOIN g ON g.raw_catalog_id = c.raw_catalog_id
LEFT JOIN a ON a.raw_catalog_id = c.raw_catalog_id
LEFT JOIN s ON s.raw_catalog_id = c.raw_catalog_id
