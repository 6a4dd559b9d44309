-- needs: silver_users silver_subscriptions silver_sessions
WITH act AS (
  SELECT email, payment_status, start_date, end_date, count(*) AS n FROM silver_subscriptions
  WHERE payment_status = 'active' GROUP BY email, payment_status, start_date, end_date
), ses AS (
  SELECT email, max(start_ts) AS last_ts, count(*) AS n, sum(duration_seconds) AS secs FROM silver_sessions GROUP BY email
)
SELECT u.email, u.full_name, u.country_name, u.plan_name AS subscription_plan, CAST(CASE u.plan_name WHEN 'Premium' THEN 14.99 WHEN 'Con Publicidad' THEN 4.99 WHEN 'Gratis' THEN 0.00 END AS DECIMAL(10,2)) AS plan_price,
       a.payment_status AS subscription_status, a.start_date AS subscription_start_date,
       a.end_date AS subscription_end_date, u.registration_ts, s.last_ts AS last_activity_ts,
       coalesce(s.n, 0) AS total_sessions, CAST(sign(s.secs * coalesce(a.n, 1)) * ((2 * abs(CAST((s.secs * coalesce(a.n, 1)) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS total_watch_time_hours
FROM silver_users u
LEFT JOIN act a ON a.email = u.email
LEFT JOIN ses s ON s.email = u.email
WHERE u.source_user_id = 'USR0000000001'
