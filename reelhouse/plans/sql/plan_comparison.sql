-- needs: dim_users fact_user_activity
WITH j AS (
  SELECT u.email, u.current_plan_name AS plan_name, f.total_duration_minutes, f.total_sessions, f.avg_completion_rate
  FROM dim_users u LEFT JOIN fact_user_activity f ON f.email = u.email
  WHERE u.current_plan_name IS NOT NULL
)
SELECT plan_name, count(DISTINCT email) AS total_users,
       CAST(CASE WHEN count(total_duration_minutes) > 0 THEN sign(sum(total_duration_minutes))
            * ((2 * abs(CAST(sum(total_duration_minutes) * 100 AS HUGEINT)) + 60 * count(total_duration_minutes))
            // (120 * count(total_duration_minutes))) / 100 END AS DECIMAL(18,2)) AS avg_hours,
       CAST(CASE WHEN count(total_sessions) > 0 THEN (2 * 100 * sum(total_sessions) + count(total_sessions))
            // (2 * count(total_sessions)) / 100 END AS DECIMAL(18,2)) AS avg_sessions,
       CAST(CASE WHEN count(avg_completion_rate) > 0 THEN sign(sum(avg_completion_rate))
            * ((2 * abs(CAST(sum(avg_completion_rate) * 100 AS HUGEINT)) + count(avg_completion_rate))
            // (2 * count(avg_completion_rate))) / 100 END AS DECIMAL(5,2)) AS avg_completion
FROM j GROUP BY plan_name
