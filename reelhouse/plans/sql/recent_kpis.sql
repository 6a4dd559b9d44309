-- needs: _daily_exact
SELECT metric_date, daily_active_users, total_sessions, unique_content_played,
       CAST(sign(secs) * ((2 * abs(CAST((secs) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS hours_streamed, avg_completion_rate, completed_sessions,
       total_ad_impressions, total_ad_clicks,
       CAST(CASE WHEN total_ad_impressions = 0 THEN 0
            ELSE (2 * 10000 * total_ad_clicks + total_ad_impressions) // (2 * total_ad_impressions) / 100 END
            AS DECIMAL(18,2)) AS daily_ctr
FROM _daily_exact WHERE metric_date >= DATE '2025-12-13'
