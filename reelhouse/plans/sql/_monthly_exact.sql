-- needs: silver_sessions silver_users
SELECT s.email, CAST(date_trunc('month', s.start_ts) AS DATE) AS activity_month, u.full_name, u.country_name,
       u.plan_name, u.source_user_id, count(*) AS total_sessions, count(DISTINCT s.raw_catalog_id) AS unique_content_watched,
       sum(s.duration_seconds) AS secs, CAST(CASE WHEN count(s.watched_pct) > 0 THEN sign(sum(s.watched_pct)) * ((2 * abs(CAST(sum(s.watched_pct) * 100 AS HUGEINT)) + count(s.watched_pct)) // (2 * count(s.watched_pct))) / 100 END AS DECIMAL(5,2)) AS avg_completion_rate,
       count(*) FILTER (WHERE s.watched_pct >= 90) AS completed_content_count
FROM silver_sessions s JOIN silver_users u ON u.email = s.email
GROUP BY s.email, CAST(date_trunc('month', s.start_ts) AS DATE), u.full_name, u.country_name, u.plan_name, u.source_user_id
