-- needs: playback_history
SELECT device_type, count(DISTINCT email) AS unique_users, count(*) AS total_sessions,
       CAST(sign(sum(completion_percentage)) * ((2 * abs(CAST(sum(completion_percentage) * 100 AS HUGEINT))
            + count(completion_percentage)) // (2 * count(completion_percentage))) / 100 AS DECIMAL(5,2))
         AS avg_completion_rate
FROM playback_history GROUP BY device_type
