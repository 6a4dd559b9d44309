-- needs:
WITH t AS (
  SELECT raw_subscription_id, payment_amount,
         regexp_replace(payment_amount, '[^0-9.]', '', 'g') AS d
  FROM raw_subscription_data
), v AS (
  SELECT *, CASE WHEN regexp_matches(d, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(d AS DECIMAL(38,10)) END AS x FROM t
)
SELECT raw_subscription_id, payment_amount,
  CAST(CASE WHEN payment_amount IS NULL OR trim(payment_amount, ' ') = '' OR x IS NULL THEN 0 ELSE round(x, 2) END
       AS DECIMAL(18,2)) AS amount,
  CASE WHEN payment_amount IS NULL OR trim(payment_amount, ' ') = '' THEN 'blank'
       WHEN x IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM v
