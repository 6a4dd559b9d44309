-- needs: ad_metrics
SELECT CAST(row_number() OVER (ORDER BY ctr_percentage DESC, total_impressions DESC, source_ad_id ASC NULLS LAST,
                                 advertiser ASC NULLS LAST, ad_duration_seconds ASC NULLS LAST) AS INTEGER) AS rank,
       source_ad_id, advertiser, ad_duration_seconds, ad_name, campaign_name, total_impressions, total_clicks,
       ctr_percentage, unique_users_reached, content_placements, first_impression_ts, last_impression_ts
FROM ad_metrics WHERE total_impressions > 0
ORDER BY rank LIMIT 10
