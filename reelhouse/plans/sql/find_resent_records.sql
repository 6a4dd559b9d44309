WITH e AS (
  SELECT 'raw_streaming_logs' AS source_table, raw_log_id AS raw_row_id,
         min(raw_log_id) OVER (PARTITION BY user_id, content_id, timestamp_inicio, timestamp_fin, dispositivo, tiempo_visto_pct, metadata_raw) AS original_row_id
  FROM raw_streaming_logs
  UNION ALL
  SELECT 'raw_ad_impressions', raw_impression_id,
         min(raw_impression_id) OVER (PARTITION BY "timestamp", ad_id, user_id, content_id, ad_placement, clicked, metadata_raw)
  FROM raw_ad_impressions
)
SELECT source_table, raw_row_id, original_row_id FROM e WHERE raw_row_id <> original_row_id
