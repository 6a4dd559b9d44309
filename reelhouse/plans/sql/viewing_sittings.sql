-- needs: silver_sessions
WITH r AS (
  SELECT email, source_content_id, start_ts, end_ts,
         max(end_ts) OVER (PARTITION BY email ORDER BY start_ts, end_ts, source_content_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
  FROM (SELECT DISTINCT email, source_content_id, start_ts, end_ts FROM silver_sessions WHERE end_ts > start_ts)
), g AS (
  SELECT *, sum(CASE WHEN start_ts <= so_far + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY email ORDER BY start_ts, end_ts, source_content_id ROWS UNBOUNDED PRECEDING) AS sitting
  FROM r
)
SELECT email, min(start_ts) AS sitting_start, max(end_ts) AS sitting_end, count(DISTINCT source_content_id) AS titles,
       CAST((CAST(sum(greatest(0, epoch_us(end_ts) - epoch_us(greatest(start_ts, coalesce(so_far, start_ts))))) AS HUGEINT) + 300000) // 600000 / 100 AS DECIMAL(18,2)) AS watched_minutes
FROM g GROUP BY email, sitting
