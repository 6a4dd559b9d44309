-- needs: silver_sessions
WITH runs AS (SELECT DISTINCT raw_log_id, start_ts, end_ts FROM silver_sessions WHERE end_ts > start_ts),
days AS (SELECT CAST(d AS TIMESTAMP) AS midnight FROM unnest(generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) t(d)),
touching AS (SELECT * FROM days JOIN runs ON start_ts < midnight + INTERVAL 1 DAY AND end_ts > midnight),
instants AS (SELECT DISTINCT midnight, greatest(start_ts, midnight) AS moment FROM touching),
counted AS (
  SELECT i.midnight, i.moment, count(*) AS running FROM instants i JOIN touching t
  ON t.midnight = i.midnight AND t.start_ts <= i.moment AND t.end_ts > i.moment GROUP BY 1, 2
)
SELECT CAST(midnight AS DATE) AS session_date, running AS peak_sessions, moment AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY running DESC, moment) = 1
