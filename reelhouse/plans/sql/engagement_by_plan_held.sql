-- needs: dim_users_history silver_sessions attribute_impressions_latest
WITH events AS (
  SELECT email, start_ts AS moment, duration_seconds AS seconds, 1 AS session, 0 AS impression, 0 AS click FROM silver_sessions
  UNION ALL
  SELECT email, impression_ts, NULL, 0, 1, CASE WHEN clicked THEN 1 ELSE 0 END FROM attribute_impressions_latest WHERE email IS NOT NULL
), held AS (
  SELECT e.*, coalesce(
           (SELECT max(version) FROM dim_users_history h WHERE h.email = e.email AND h.valid_from <= e.moment), 1) AS version
  FROM events e
)
SELECT CAST(date_trunc('month', moment) AS DATE) AS activity_month, plan_name,
       count(DISTINCT CASE WHEN session = 1 THEN email END) AS active_users, CAST(sum(session) AS BIGINT) AS total_sessions,
       CAST(round(CAST(sum(seconds) AS DECIMAL(30,10)) / 3600, 2) AS DECIMAL(18,2)) AS hours_watched,
       CAST(sum(impression) AS BIGINT) AS ad_impressions, CAST(sum(click) AS BIGINT) AS ad_clicks
FROM held JOIN dim_users_history USING (email, version) GROUP BY 1, 2
