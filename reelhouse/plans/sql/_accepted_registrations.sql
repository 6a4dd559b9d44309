-- needs:
WITH parts AS (
  SELECT *, trim(fecha_registro, ' ') AS t,
         '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?$' AS pat
  FROM user_registrations WHERE user_id IS NOT NULL
), typed AS (
  SELECT raw_id, fecha_ingesta, lower(trim(email, ' ')) AS email, user_id AS source_user_id, trim(nombre, ' ') AS full_name,
         nullif(trim(pais, ' '), '') AS country_name,
         CASE WHEN trim(tipo_suscripcion, ' ') IN ('Premium', 'Con Publicidad', 'Gratis') THEN trim(tipo_suscripcion, ' ') END AS plan_name,
         CASE WHEN regexp_matches(t, pat) THEN timezone('UTC', try_cast(
              regexp_extract(t, pat, 1) || ' ' || coalesce(nullif(regexp_extract(t, pat, 2), ''), '00:00:00')
              || CASE WHEN regexp_extract(t, pat, 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(t, pat, 3) END AS TIMESTAMPTZ)) END AS registration_ts,
         fecha_registro
  FROM parts WHERE nombre IS NOT NULL AND email IS NOT NULL
)
SELECT * EXCLUDE (fecha_registro) FROM typed WHERE fecha_registro IS NULL OR registration_ts IS NOT NULL
