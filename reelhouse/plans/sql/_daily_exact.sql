-- needs: silver_sessions attribute_impressions
WITH d AS (
  SELECT CAST(start_ts AS DATE) AS metric_date, count(DISTINCT email) AS daily_active_users,
         count(*) AS total_sessions, count(DISTINCT raw_catalog_id) AS unique_content_played,
         sum(duration_seconds) AS secs, CAST(CASE WHEN count(watched_pct) > 0 THEN sign(sum(watched_pct)) * ((2 * abs(CAST(sum(watched_pct) * 100 AS HUGEINT)) + count(watched_pct)) // (2 * count(watched_pct))) / 100 END AS DECIMAL(5,2)) AS avg_completion_rate,
         count(*) FILTER (WHERE watched_pct >= 90) AS completed_sessions
  FROM silver_sessions GROUP BY 1
), a AS (
  SELECT CAST(impression_ts AS DATE) AS metric_date, count(*) AS n, count(*) FILTER (WHERE clicked) AS c
  FROM attribute_impressions GROUP BY 1
)
SELECT d.*, coalesce(a.n, 0) AS total_ad_impressions, coalesce(a.c, 0) AS total_ad_clicks
FROM d LEFT JOIN a USING (metric_date)
