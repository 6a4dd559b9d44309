-- needs: attribute_impressions silver_sessions
WITH own AS (
  SELECT raw_impression_id,
         CASE WHEN json_valid(metadata_raw) THEN json_extract_string(metadata_raw, '$.advertiser') END AS adv,
         try_cast(CASE WHEN json_valid(metadata_raw) THEN json_extract_string(metadata_raw, '$.ad_duration_sec') END
                  AS DECIMAL(10,2)) AS dur
  FROM raw_ad_impressions
), p AS (
  SELECT a.*, s.start_ts AS session_start
  FROM attribute_impressions a
  JOIN own o ON o.raw_impression_id = a.raw_impression_id AND a.advertiser IS NOT DISTINCT FROM o.adv
       AND a.ad_duration_seconds IS NOT DISTINCT FROM o.dur
  LEFT JOIN silver_sessions s ON s.raw_log_id = a.session_raw_log_id AND s.email = a.email
       AND s.raw_catalog_id = a.raw_catalog_id
)
SELECT raw_impression_id, source_ad_id, advertiser, ad_duration_seconds, email, raw_catalog_id,
       session_raw_log_id, impression_ts, ad_placement, clicked
FROM p
QUALIFY row_number() OVER (PARTITION BY raw_impression_id
        ORDER BY (session_raw_log_id IS NULL), session_start DESC, session_raw_log_id DESC,
                 email ASC NULLS LAST, raw_catalog_id ASC NULLS LAST) = 1
