-- needs: fact_user_activity dim_users dim_content
WITH v AS (
  SELECT u.country_name, c.title, c.content_type, sum(f.total_sessions) AS total_views
  FROM fact_user_activity f JOIN dim_users u ON u.email = f.email
  JOIN dim_content c ON c.raw_catalog_id = f.raw_catalog_id
  GROUP BY u.country_name, c.title, c.content_type
)
SELECT country_name, rank, title, content_type, total_views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_name ORDER BY total_views DESC, title, content_type)
                 AS INTEGER) AS rank FROM v)
WHERE rank <= 3
