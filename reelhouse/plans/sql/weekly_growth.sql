-- needs: _daily_exact
SELECT CAST(date_trunc('week', metric_date) AS DATE) AS week_start, avg(daily_active_users) AS avg_daily_users,
       sum(total_sessions) AS total_sessions, CAST(sign(sum(secs)) * ((2 * abs(CAST((sum(secs)) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS total_hours
FROM _daily_exact WHERE metric_date >= DATE '2025-11-22'
GROUP BY 1
