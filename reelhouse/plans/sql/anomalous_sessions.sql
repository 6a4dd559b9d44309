-- needs: silver_sessions
SELECT raw_log_id, email, raw_catalog_id, start_ts, end_ts, duration_seconds,
       CAST(sign(duration_seconds) * ((2 * abs(CAST(duration_seconds * 100 AS HUGEINT)) + 60) // 120) / 100 AS DECIMAL(18,2)) AS duration_minutes, watched_pct
FROM silver_sessions WHERE duration_seconds < 10 OR duration_seconds > 18000
