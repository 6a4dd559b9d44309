-- needs: silver_subscriptions
WITH latest AS (
  SELECT * FROM silver_subscriptions QUALIFY row_number() OVER (PARTITION BY source_subscription_id ORDER BY raw_subscription_id DESC) = 1
), held AS (SELECT * FROM latest WHERE end_date IS NULL OR end_date >= start_date),
months AS (
  SELECT plan_name, CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS next_month
  FROM unnest(generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) t(m), unnest(['Premium', 'Con Publicidad', 'Gratis']) p(plan_name)
), counted AS (
  SELECT m.plan_name, month, count(*) FILTER (start_date < month AND (end_date IS NULL OR end_date >= month)) AS opening,
         count(*) FILTER (start_date >= month AND start_date < next_month) AS started,
         count(*) FILTER (end_date >= month AND end_date < next_month) AS ended,
         count(*) FILTER (start_date < month AND end_date >= month AND end_date < next_month) AS gone
  FROM months m LEFT JOIN held h ON h.plan_name = m.plan_name GROUP BY 1, 2
)
SELECT plan_name, month, opening, started, ended, opening + started - ended AS closing,
       CAST(CASE WHEN opening > 0 THEN round(CAST(gone AS DECIMAL(18,0)) * 100 / opening, 2) END AS DECIMAL(5,2)) AS churn_pct FROM counted
