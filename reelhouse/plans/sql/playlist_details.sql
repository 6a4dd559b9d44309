-- needs: silver_users silver_content
WITH it AS (
  SELECT i.playlist_id, count(*) AS n, string_agg(c.title, ' | ' ORDER BY i.position, c.title) AS titles,
         sum(c.duration_minutes) AS mins
  FROM playlist_items i LEFT JOIN silver_content c ON c.source_content_id = i.content_id
  GROUP BY i.playlist_id
)
SELECT p.playlist_id, u.email, u.full_name AS user_name, p.name AS playlist_name,
       p.description AS playlist_description, p.created_at AS playlist_created_at,
       coalesce(it.n, 0) AS total_items, it.titles AS content_titles,
       CAST(it.mins AS DECIMAL(20,2)) AS total_duration_minutes
FROM playlists p JOIN silver_users u ON u.source_user_id = p.user_id
LEFT JOIN it ON it.playlist_id = p.playlist_id
