-- needs: playback_history silver_users
SELECT user_name, content_type, count(*) AS total_plays, CAST(CASE WHEN count(completion_percentage) > 0 THEN sign(sum(completion_percentage)) * ((2 * abs(CAST(sum(completion_percentage) * 100 AS HUGEINT)) + count(completion_percentage)) // (2 * count(completion_percentage))) / 100 END AS DECIMAL(5,2)) AS avg_completion_rate,
       CAST(sum(session_duration_minutes) AS DECIMAL(18,2)) AS total_minutes
FROM playback_history
WHERE email IN (SELECT email FROM silver_users WHERE source_user_id = 'USR0000000001')
GROUP BY user_name, content_type
