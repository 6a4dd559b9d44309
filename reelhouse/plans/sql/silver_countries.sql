-- needs:
SELECT n.country_name, l.iso_code, l.region
FROM (SELECT DISTINCT trim(pais, ' ') AS country_name FROM user_registrations
      WHERE pais IS NOT NULL AND trim(pais, ' ') <> '') n
LEFT JOIN country_lookup l ON l.country_name = n.country_name
