-- needs: silver_users silver_sessions
WITH cohort AS (
  SELECT email, CAST(date_trunc('month', registration_ts) AS DATE) AS cohort_month FROM silver_users WHERE registration_ts IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohort GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, CAST(start_ts AS DATE)) AS INTEGER) AS months_since, cohort_users,
       count(DISTINCT email) AS active_users,
       CAST(round(CAST(count(DISTINCT email) AS DECIMAL(18,0)) * 100 / cohort_users, 2) AS DECIMAL(5,2)) AS retention_pct
FROM silver_sessions JOIN cohort USING (email) JOIN sizes USING (cohort_month)
WHERE datediff('month', cohort_month, CAST(start_ts AS DATE)) >= 0 GROUP BY 1, 2, 3
