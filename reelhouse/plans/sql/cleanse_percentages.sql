-- needs:
WITH t AS (
  SELECT raw_log_id, tiempo_visto_pct, trim(replace(tiempo_visto_pct, '%', ''), ' ') AS s
  FROM raw_streaming_logs
), v AS (
  SELECT *, CASE WHEN regexp_matches(s, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(s AS DECIMAL(38,10)) END AS x
  FROM t
)
SELECT raw_log_id, tiempo_visto_pct,
  CAST(CASE WHEN tiempo_visto_pct IS NULL OR trim(tiempo_visto_pct, ' ') = '' OR x IS NULL THEN 0
            WHEN x > 0 AND x <= 1 THEN round(x * 100, 2) ELSE round(x, 2) END AS DECIMAL(18,2)) AS watched_pct,
  CASE WHEN tiempo_visto_pct IS NULL OR trim(tiempo_visto_pct, ' ') = '' THEN 'blank'
       WHEN x IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM v
