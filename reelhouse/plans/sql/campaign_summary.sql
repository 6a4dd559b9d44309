-- needs: silver_ad_campaigns silver_ads attribute_impressions
WITH j AS (
  SELECT c.advertiser, c.campaign_name, c.start_date, c.end_date, a.source_ad_id, a.duration_seconds,
         i.raw_impression_id, i.clicked, i.email, i.ad_duration_seconds
  FROM silver_ad_campaigns c
  LEFT JOIN silver_ads a ON a.advertiser = c.advertiser
  LEFT JOIN attribute_impressions i ON i.source_ad_id = a.source_ad_id AND i.advertiser = a.advertiser
       AND i.ad_duration_seconds IS NOT DISTINCT FROM a.duration_seconds
)
SELECT advertiser, campaign_name, start_date AS campaign_start_date, end_date AS campaign_end_date,
       count(DISTINCT (source_ad_id, duration_seconds)) FILTER (WHERE source_ad_id IS NOT NULL) AS total_ads,
       count(raw_impression_id) AS total_impressions,
       count(raw_impression_id) FILTER (WHERE clicked) AS total_clicks,
       CAST(CASE WHEN count(raw_impression_id) = 0 THEN 0
            ELSE (2 * 10000 * count(raw_impression_id) FILTER (WHERE clicked) + count(raw_impression_id))
                 // (2 * count(raw_impression_id)) / 100 END AS DECIMAL(5,2)) AS click_through_rate_pct,
       count(DISTINCT email) AS unique_users_reached,
       CAST(sum(CASE WHEN raw_impression_id IS NOT NULL THEN ad_duration_seconds ELSE duration_seconds END)
            AS DECIMAL(18,2)) AS total_ad_time_seconds,
       CAST(sum(ad_duration_seconds) AS DECIMAL(18,2)) AS served_ad_time_seconds
FROM j GROUP BY advertiser, campaign_name, start_date, end_date
