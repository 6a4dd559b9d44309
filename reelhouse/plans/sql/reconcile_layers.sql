-- needs: silver_users silver_content silver_sessions silver_subscriptions attribute_impressions reject_unparseable_rows fact_user_activity fact_ad_performance
WITH rejected AS (SELECT source_table AS feed, count(*) AS rejected FROM reject_unparseable_rows GROUP BY 1),
counted(feed, silver_table, raw_rows, without_id, kept, silver_rows, gold_events) AS (
  SELECT 'user_registrations', 'silver_users', count(*), count(*) FILTER (user_id IS NULL),
         (SELECT count(*) FROM silver_users), (SELECT count(*) FROM silver_users), NULL FROM user_registrations
  UNION ALL SELECT 'raw_catalog_data', 'silver_content', count(*), count(*) FILTER (content_id IS NULL),
         (SELECT count(*) FROM silver_content), (SELECT count(*) FROM silver_content), NULL FROM raw_catalog_data
  UNION ALL SELECT 'raw_streaming_logs', 'silver_sessions', count(*), 0, (SELECT count(DISTINCT raw_log_id) FROM silver_sessions),
         (SELECT count(*) FROM silver_sessions), (SELECT coalesce(sum(total_sessions), 0) FROM fact_user_activity) FROM raw_streaming_logs
  UNION ALL SELECT 'raw_subscription_data', 'silver_subscriptions', count(*), count(*) FILTER (subscription_id IS NULL),
         (SELECT count(DISTINCT raw_subscription_id) FROM silver_subscriptions), (SELECT count(*) FROM silver_subscriptions), NULL FROM raw_subscription_data
  UNION ALL SELECT 'raw_ad_impressions', 'attribute_impressions', count(*), count(*) FILTER (ad_id IS NULL),
         (SELECT count(DISTINCT raw_impression_id) FROM attribute_impressions), (SELECT count(*) FROM attribute_impressions),
         (SELECT coalesce(sum(total_impressions), 0) FROM fact_ad_performance) FROM raw_ad_impressions
), rest AS (SELECT c.*, coalesce(rejected, 0) AS rejected, raw_rows - without_id - kept - coalesce(rejected, 0) AS others FROM counted c LEFT JOIN rejected USING (feed))
SELECT feed, silver_table, raw_rows, without_id, CASE WHEN feed IN ('raw_streaming_logs', 'raw_subscription_data') THEN others ELSE 0 END AS unmatched,
       rejected, CASE WHEN feed = 'user_registrations' THEN others ELSE 0 END AS duplicates, kept, silver_rows,
       CAST(gold_events AS BIGINT) AS gold_events, CAST(silver_rows - gold_events AS BIGINT) AS outside_calendar FROM rest
