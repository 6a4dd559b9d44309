-- needs: playlist_details
SELECT CAST(row_number() OVER (ORDER BY total_items DESC, total_duration_minutes DESC NULLS FIRST, playlist_id, email)
            AS INTEGER) AS rank,
       playlist_id, email, user_name, playlist_name, total_items,
       CAST(sign(total_duration_minutes) * ((2 * abs(CAST((total_duration_minutes) * 100 AS HUGEINT)) + 60) // (2 * 60)) / 100 AS DECIMAL(18,2)) AS total_duration_hours, playlist_created_at
FROM playlist_details WHERE total_items > 0
ORDER BY rank LIMIT 10
