-- needs: silver_users silver_content cleanse_percentages
WITH l AS (
  SELECT raw_log_id, user_id, content_id, timestamp_fin, dispositivo,
         trim(timestamp_inicio, ' ') AS a, trim(timestamp_fin, ' ') AS b,
         '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$' AS pat
  FROM raw_streaming_logs
), p AS (
  SELECT *,
    CASE WHEN regexp_matches(a, pat) THEN timezone('UTC', try_cast(regexp_extract(a, pat, 1) || ' '
         || coalesce(nullif(regexp_extract(a, pat, 2), ''), '00:00:00')
         || CASE WHEN regexp_extract(a, pat, 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(a, pat, 3) END
         AS TIMESTAMPTZ)) END AS start_ts,
    CASE WHEN regexp_matches(b, pat) THEN timezone('UTC', try_cast(regexp_extract(b, pat, 1) || ' '
         || coalesce(nullif(regexp_extract(b, pat, 2), ''), '00:00:00')
         || CASE WHEN regexp_extract(b, pat, 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(b, pat, 3) END
         AS TIMESTAMPTZ)) END AS end_ts,
    CASE WHEN regexp_matches(a, pat) THEN try_cast(regexp_extract(a, pat, 1) || ' '
         || coalesce(nullif(regexp_extract(a, pat, 2), ''), '00:00:00') AS TIMESTAMP) END AS wall_a,
    CASE WHEN regexp_matches(b, pat) THEN try_cast(regexp_extract(b, pat, 1) || ' '
         || coalesce(nullif(regexp_extract(b, pat, 2), ''), '00:00:00') AS TIMESTAMP) END AS wall_b
  FROM l
), d AS (
  SELECT *, epoch_us(wall_b) - epoch_us(wall_a) AS us FROM p
)
SELECT d.raw_log_id, u.email, c.raw_catalog_id, d.user_id AS source_user_id, d.content_id AS source_content_id,
       trim(d.dispositivo, ' ') AS device_type, d.start_ts, d.end_ts,
       CAST(CASE WHEN d.timestamp_fin IS NULL THEN NULL
                 ELSE sign(d.us) * ((abs(d.us) + 5000) // 10000) / 100 END AS DECIMAL(18,2)) AS duration_seconds,
       CAST(cp.watched_pct AS DECIMAL(5,2)) AS watched_pct
FROM d
JOIN silver_users u ON u.source_user_id = d.user_id
JOIN silver_content c ON c.source_content_id = d.content_id
JOIN cleanse_percentages cp ON cp.raw_log_id = d.raw_log_id
WHERE d.start_ts IS NOT NULL AND NOT (d.timestamp_fin IS NOT NULL AND d.end_ts IS NULL)
  AND abs(cp.watched_pct) < 1000
