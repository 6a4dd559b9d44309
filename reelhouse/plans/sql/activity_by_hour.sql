-- needs: fact_user_activity
SELECT hour, CASE WHEN hour <= 5 THEN 'Madrugada' WHEN hour <= 11 THEN 'Mañana' WHEN hour <= 17 THEN 'Tarde'
                  ELSE 'Noche' END AS time_period,
       count(DISTINCT email) AS unique_users, sum(total_sessions) AS total_sessions,
       CAST(sign(sum(total_duration_minutes)) * ((2 * abs(CAST((sum(total_duration_minutes)) * 100 AS HUGEINT)) + 60) // (2 * 60)) / 100 AS DECIMAL(18,2)) AS total_hours, CAST(CASE WHEN count(avg_completion_rate) > 0 THEN sign(sum(avg_completion_rate)) * ((2 * abs(CAST(sum(avg_completion_rate) * 100 AS HUGEINT)) + count(avg_completion_rate)) // (2 * count(avg_completion_rate))) / 100 END AS DECIMAL(5,2)) AS avg_completion
FROM fact_user_activity GROUP BY 1, 2
