-- needs: fact_user_activity
WITH f AS (SELECT *, dayofweek(activity_date) IN (0, 6) AS is_weekend FROM fact_user_activity)
SELECT is_weekend, CASE WHEN is_weekend THEN 'Fin de Semana' ELSE 'Días Laborables' END AS period,
       count(DISTINCT email) AS unique_users, sum(total_sessions) AS total_sessions,
       CAST(sign(sum(total_duration_minutes)) * ((2 * abs(CAST(sum(total_duration_minutes) * 100 AS HUGEINT))
            + 60 * count(total_duration_minutes)) // (120 * count(total_duration_minutes))) / 100 AS DECIMAL(18,2))
         AS avg_hours_per_row,
       CAST(sign(sum(avg_completion_rate)) * ((2 * abs(CAST(sum(avg_completion_rate) * 100 AS HUGEINT))
            + count(avg_completion_rate)) // (2 * count(avg_completion_rate))) / 100 AS DECIMAL(5,2)) AS avg_completion
FROM f GROUP BY is_weekend
