-- needs: _accepted_registrations
WITH applied AS (
  SELECT * FROM _accepted_registrations QUALIFY row_number() OVER (PARTITION BY email, fecha_ingesta ORDER BY raw_id DESC) = 1
), marked AS (
  SELECT *, row(source_user_id, full_name, country_name, plan_name, registration_ts) AS state,
         lag(row(source_user_id, full_name, country_name, plan_name, registration_ts)) OVER w AS before, row_number() OVER w AS n
  FROM applied WINDOW w AS (PARTITION BY email ORDER BY fecha_ingesta)
), opened AS (SELECT * FROM marked WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT email, CAST(row_number() OVER w AS INTEGER) AS version, source_user_id, full_name, country_name, plan_name, registration_ts,
       fecha_ingesta AS valid_from, lead(fecha_ingesta) OVER w AS valid_to, lead(fecha_ingesta) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY email ORDER BY fecha_ingesta)
