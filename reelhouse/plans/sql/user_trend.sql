-- needs: _monthly_exact
SELECT email, activity_month, total_sessions, unique_content_watched, CAST(sign(secs) * ((2 * abs(CAST((secs) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS hours_watched,
       avg_completion_rate, completed_content_count
FROM _monthly_exact
WHERE source_user_id = 'USR0000000001' AND activity_month >= DATE '2025-06-01'
