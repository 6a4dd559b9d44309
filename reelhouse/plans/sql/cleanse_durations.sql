-- needs:
WITH t AS (
  SELECT raw_catalog_id, duracion, lower(trim(duracion, ' ')) AS s,
         regexp_replace(lower(trim(duracion, ' ')), '[^0-9.]', '', 'g') AS digits,
         string_split(lower(trim(duracion, ' ')), ':') AS p,
         '^[+-]?[0-9]+(\.[0-9]+)?$' AS dec
  FROM raw_catalog_data
), n AS (
  SELECT *,
    CASE WHEN duracion IS NULL OR trim(duracion, ' ') = '' THEN NULL
         WHEN contains(s, 'min') THEN CASE WHEN regexp_matches(digits, dec) THEN CAST(digits AS DECIMAL(38,10)) END
         WHEN len(p) = 3 THEN CASE WHEN regexp_matches(p[1], dec) AND regexp_matches(p[2], dec) AND regexp_matches(p[3], dec)
              THEN CAST(p[1] AS DECIMAL(38,10)) * 60 + CAST(p[2] AS DECIMAL(38,10)) + CAST(p[3] AS DECIMAL(38,10)) / 60 END
         WHEN len(p) = 2 THEN CASE WHEN regexp_matches(p[1], dec) AND regexp_matches(p[2], dec)
              THEN CAST(p[1] AS DECIMAL(38,10)) + CAST(p[2] AS DECIMAL(38,10)) / 60 END
         WHEN regexp_matches(s, '^[0-9.]+$') THEN CASE WHEN regexp_matches(s, dec) THEN CAST(s AS DECIMAL(38,10)) END
    END AS num
  FROM t
)
SELECT raw_catalog_id, duracion,
  CAST(CASE WHEN duracion IS NULL OR trim(duracion, ' ') = '' THEN 0
            WHEN contains(s, 'min') AND digits = '' THEN NULL
            ELSE coalesce(round(num, 2), 0) END AS DECIMAL(18,2)) AS duration_minutes,
  CASE WHEN duracion IS NULL OR trim(duracion, ' ') = '' THEN 'blank'
       WHEN num IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM n
