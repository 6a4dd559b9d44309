-- needs: silver_subscriptions
WITH latest AS (
  SELECT DISTINCT source_subscription_id, plan_name, currency, payment_status, payment_amount, start_date, end_date
  FROM silver_subscriptions
  QUALIFY raw_subscription_id = max(raw_subscription_id) OVER (PARTITION BY source_subscription_id)
), months AS (
  SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT month, plan_name, currency, payment_status, count(*) AS subscriptions, CAST(sum(payment_amount) AS DECIMAL(18,2)) AS monthly_amount
FROM latest JOIN months ON start_date <= month_end AND (end_date IS NULL OR end_date > month_end)
WHERE end_date IS NULL OR end_date >= start_date
GROUP BY ALL
