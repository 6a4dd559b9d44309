-- needs:
SELECT DISTINCT adv AS advertiser, 'Campaña ' || adv AS campaign_name, DATE '2024-01-01' AS start_date,
       DATE '2024-12-31' AS end_date, CAST(50000.00 AS DECIMAL(14,2)) AS budget_amount
FROM (SELECT CASE WHEN json_valid(metadata_raw) THEN json_extract_string(metadata_raw, '$.advertiser') END AS adv
      FROM raw_ad_impressions)
WHERE adv IS NOT NULL
