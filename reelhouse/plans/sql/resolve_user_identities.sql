-- needs:
WITH RECURSIVE links AS (
  SELECT DISTINCT lower(trim(email, ' ')) AS email, user_id FROM user_registrations WHERE trim(email, ' ') <> '' AND trim(user_id, ' ') <> ''
), reached(email, other) AS (
  SELECT email, email FROM links
  UNION
  SELECT r.email, b.email FROM reached r JOIN links a ON a.email = r.other JOIN links b ON b.user_id = a.user_id
), person AS (SELECT email, min(other) AS person_email FROM reached GROUP BY 1),
named AS (
  SELECT 'email' AS identifier_type, email AS identifier, person_email FROM person
  UNION
  SELECT 'user_id', user_id, person_email FROM links JOIN person USING (email)
)
SELECT *, count(*) FILTER (identifier_type = 'email') OVER (PARTITION BY person_email) AS person_emails,
       count(*) FILTER (identifier_type = 'user_id') OVER (PARTITION BY person_email) AS person_user_ids FROM named
