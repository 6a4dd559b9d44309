-- needs: _monthly_exact
SELECT CAST(row_number() OVER (ORDER BY secs DESC NULLS FIRST, email) AS INTEGER) AS rank, email, full_name,
       country_name, plan_name, activity_month, total_sessions, unique_content_watched,
       CAST(sign(secs) * ((2 * abs(CAST((secs) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS hours_watched, avg_completion_rate, completed_content_count
FROM _monthly_exact WHERE activity_month = DATE '2025-12-01'
ORDER BY rank LIMIT 10
