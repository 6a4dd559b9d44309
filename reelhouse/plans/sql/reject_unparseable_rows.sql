-- needs: silver_users silver_content cleanse_percentages
WITH r AS (
  SELECT 'user_registrations' AS source_table, raw_id AS raw_row_id,
         CASE WHEN nombre IS NULL THEN 'null_name' WHEN email IS NULL THEN 'null_email'
              WHEN fecha_registro IS NOT NULL AND (CASE WHEN regexp_matches(trim(fecha_registro, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast(regexp_extract(trim(fecha_registro, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(trim(fecha_registro, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(trim(fecha_registro, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(trim(fecha_registro, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_registration_ts' END AS reason
  FROM user_registrations WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'raw_catalog_data', raw_catalog_id,
         CASE WHEN titulo IS NULL THEN 'null_title' WHEN tipo IS NULL THEN 'null_type'
              WHEN nullif(trim(anio, ' '), '') IS NOT NULL
                   AND NOT regexp_matches(trim(anio, ' '), '^[+-]?[0-9]+$') THEN 'bad_year' END
  FROM raw_catalog_data WHERE content_id IS NOT NULL
  UNION ALL
  SELECT 'raw_streaming_logs', l.raw_log_id,
         CASE WHEN (CASE WHEN regexp_matches(trim(l.timestamp_inicio, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast(regexp_extract(trim(l.timestamp_inicio, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(trim(l.timestamp_inicio, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(trim(l.timestamp_inicio, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(trim(l.timestamp_inicio, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_start_ts'
              WHEN l.timestamp_fin IS NOT NULL AND (CASE WHEN regexp_matches(trim(l.timestamp_fin, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast(regexp_extract(trim(l.timestamp_fin, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(trim(l.timestamp_fin, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(trim(l.timestamp_fin, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(trim(l.timestamp_fin, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_end_ts'
              WHEN abs(cp.watched_pct) >= 1000 THEN 'pct_out_of_range' END
  FROM raw_streaming_logs l JOIN cleanse_percentages cp ON cp.raw_log_id = l.raw_log_id
  WHERE EXISTS (SELECT 1 FROM silver_users u WHERE u.source_user_id = l.user_id)
    AND EXISTS (SELECT 1 FROM silver_content c WHERE c.source_content_id = l.content_id)
  UNION ALL
  SELECT 'raw_subscription_data', s.raw_subscription_id,
         CASE WHEN NOT coalesce(regexp_matches(trim(s.start_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2}$'), false)
                   OR try_cast(replace(trim(s.start_date, ' '), '/', '-') AS DATE) IS NULL THEN 'bad_start_date'
              WHEN s.end_date IS NOT NULL AND (NOT regexp_matches(trim(s.end_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2}$')
                   OR try_cast(replace(trim(s.end_date, ' '), '/', '-') AS DATE) IS NULL) THEN 'bad_end_date'
              WHEN s.payment_status IS NULL THEN 'null_payment_status' END
  FROM raw_subscription_data s
  WHERE s.subscription_id IS NOT NULL AND trim(s.plan_type, ' ') IN ('Premium', 'Con Publicidad', 'Gratis')
    AND EXISTS (SELECT 1 FROM silver_users u WHERE u.source_user_id = s.user_id)
  UNION ALL
  SELECT 'raw_ad_impressions', raw_impression_id,
         CASE WHEN (CASE WHEN regexp_matches(trim(timestamp, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN try_cast(regexp_extract(trim(timestamp, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(trim(timestamp, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(trim(timestamp, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(trim(timestamp, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_impression_ts' END
  FROM raw_ad_impressions WHERE ad_id IS NOT NULL
)
SELECT source_table, raw_row_id, min(reason) AS reason FROM r WHERE reason IS NOT NULL
GROUP BY source_table, raw_row_id
