-- needs: fact_content_popularity silver_sessions
WITH q AS (
  SELECT CAST(year(activity_date) AS INTEGER) AS year, CAST(quarter(activity_date) AS INTEGER) AS quarter,
         count(DISTINCT raw_catalog_id) AS content_played, sum(total_views) AS total_views,
         sum(unique_users) AS unique_users, CAST(sign(sum(total_watch_time_minutes)) * ((2 * abs(CAST((sum(total_watch_time_minutes)) * 100 AS HUGEINT)) + 60) // (2 * 60)) / 100 AS DECIMAL(18,2)) AS total_hours
  FROM fact_content_popularity GROUP BY 1, 2
), e AS (
  SELECT CAST(year(start_ts) AS INTEGER) AS year, CAST(quarter(start_ts) AS INTEGER) AS quarter,
         count(*) AS exact_views, count(DISTINCT email) AS exact_users
  FROM silver_sessions GROUP BY 1, 2
)
SELECT q.*, coalesce(e.exact_views, 0) AS exact_views, coalesce(e.exact_users, 0) AS exact_users
FROM q LEFT JOIN e ON e.year = q.year AND e.quarter = q.quarter
