-- needs: cleanse_durations cleanse_percentages cleanse_flags cleanse_amounts
SELECT 'raw_catalog_data' AS source_table, 'duracion' AS field, status, count(*) AS rows FROM cleanse_durations GROUP BY status
UNION ALL SELECT 'raw_streaming_logs', 'tiempo_visto_pct', status, count(*) FROM cleanse_percentages GROUP BY status
UNION ALL SELECT 'raw_ad_impressions', 'clicked', status, count(*) FROM cleanse_flags GROUP BY status
UNION ALL SELECT 'raw_subscription_data', 'payment_amount', status, count(*) FROM cleanse_amounts GROUP BY status
