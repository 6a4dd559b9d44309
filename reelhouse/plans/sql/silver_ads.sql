-- needs: silver_ad_campaigns
WITH v AS (
  SELECT DISTINCT ad_id AS source_ad_id,
         CASE WHEN json_valid(metadata_raw) THEN json_extract_string(metadata_raw, '$.advertiser') END AS advertiser,
         try_cast(CASE WHEN json_valid(metadata_raw) THEN json_extract_string(metadata_raw, '$.ad_duration_sec') END
                  AS DECIMAL(10,2)) AS duration_seconds
  FROM raw_ad_impressions WHERE ad_id IS NOT NULL
)
SELECT v.source_ad_id, v.advertiser, v.duration_seconds, 'Anuncio ' || v.source_ad_id AS title, c.campaign_name
FROM v LEFT JOIN silver_ad_campaigns c ON c.advertiser = v.advertiser
