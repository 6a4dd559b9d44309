-- needs: silver_users silver_content silver_sessions attribute_impressions reject_unparseable_rows
SELECT 'email_many_ids' AS check_name, count(*) AS violations FROM (
  SELECT lower(trim(email, ' ')) FROM user_registrations WHERE email IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT user_id) >= 2)
UNION ALL SELECT 'id_many_users', count(*) FROM (
  SELECT source_user_id FROM silver_users GROUP BY 1 HAVING count(*) >= 2)
UNION ALL SELECT 'log_unknown_user', count(*) FROM raw_streaming_logs l
  WHERE l.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.source_user_id = l.user_id)
UNION ALL SELECT 'log_unknown_content', count(*) FROM raw_streaming_logs l
  WHERE l.content_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM silver_content c WHERE c.source_content_id = l.content_id)
UNION ALL SELECT 'sub_unknown_user', count(*) FROM raw_subscription_data s
  WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.source_user_id = s.user_id)
UNION ALL SELECT 'session_outside_calendar', count(*) FROM silver_sessions
  WHERE CAST(start_ts AS DATE) NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
UNION ALL SELECT 'impression_outside_calendar', count(*) FROM attribute_impressions
  WHERE CAST(impression_ts AS DATE) NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
UNION ALL SELECT 'impression_many_sessions', count(*) FROM (
  SELECT raw_impression_id FROM attribute_impressions WHERE session_raw_log_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT (session_raw_log_id, email, raw_catalog_id)) >= 2)
UNION ALL SELECT 'item_orphan_playlist', count(*) FROM playlist_items i
  WHERE NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = i.playlist_id)
UNION ALL SELECT 'item_unknown_content', count(*) FROM playlist_items i
  WHERE NOT EXISTS (SELECT 1 FROM silver_content c WHERE c.source_content_id = i.content_id)
UNION ALL SELECT 'rejected_rows', count(*) FROM reject_unparseable_rows
