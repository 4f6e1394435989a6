-- Customer ids that ever shared an email address, directly or through others, and the smallest id of each group.
WITH RECURSIVE held AS (
  SELECT DISTINCT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address FROM customer_log
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (address) WHERE address <> ''
), reached AS (
  SELECT DISTINCT id AS a, id AS b FROM customer_log
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a
