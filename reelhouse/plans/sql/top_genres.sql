-- needs: _genre_exact
SELECT genre_name, content_type, total_content_items, total_views, unique_viewers,
       CAST(sign(secs) * ((2 * abs(CAST((secs) * 100 AS HUGEINT)) + 3600) // (2 * 3600)) / 100 AS DECIMAL(18,2)) AS hours_watched, avg_completion_rate,
       CAST((2 * 100 * total_views + total_content_items) // (2 * total_content_items) / 100 AS DECIMAL(18,2))
         AS avg_views_per_content
FROM _genre_exact WHERE total_views > 0
