-- needs: campaign_summary
SELECT advertiser, campaign_name, total_ads, total_impressions, total_clicks, click_through_rate_pct,
       unique_users_reached, CAST(sign(total_ad_time_seconds) * ((2 * abs(CAST((total_ad_time_seconds) * 100 AS HUGEINT)) + 60) // (2 * 60)) / 100 AS DECIMAL(18,2)) AS total_ad_time_minutes
FROM campaign_summary WHERE total_impressions > 0
