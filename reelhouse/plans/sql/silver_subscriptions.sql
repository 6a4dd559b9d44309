-- needs: silver_users cleanse_amounts
WITH s AS (
  SELECT *, trim(start_date, ' ') AS a, trim(end_date, ' ') AS b,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2}$' AS pat
  FROM raw_subscription_data WHERE subscription_id IS NOT NULL
), t AS (
  SELECT *, CASE WHEN regexp_matches(a, pat) THEN try_cast(replace(a, '/', '-') AS DATE) END AS sd,
            CASE WHEN regexp_matches(b, pat) THEN try_cast(replace(b, '/', '-') AS DATE) END AS ed
  FROM s
)
SELECT t.raw_subscription_id, u.email, t.subscription_id AS source_subscription_id,
       trim(t.plan_type, ' ') AS plan_name, t.sd AS start_date, t.ed AS end_date,
       lower(trim(t.payment_status, ' ')) AS payment_status,
       CAST(am.amount AS DECIMAL(10,2)) AS payment_amount, upper(trim(t.currency, ' ')) AS currency
FROM t
JOIN silver_users u ON u.source_user_id = t.user_id
JOIN cleanse_amounts am ON am.raw_subscription_id = t.raw_subscription_id
WHERE trim(t.plan_type, ' ') IN ('Premium', 'Con Publicidad', 'Gratis')
  AND t.sd IS NOT NULL AND NOT (t.end_date IS NOT NULL AND t.ed IS NULL) AND t.payment_status IS NOT NULL
