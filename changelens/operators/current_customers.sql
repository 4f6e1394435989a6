-- The table as its change log leaves it: each id's last event decides, a delete removes the id.
SELECT id, email, first_name, last_name, city, country, tier, created_at, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log
) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'
