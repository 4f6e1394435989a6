-- All stored customer rows, without the personal data of customers whose last event is a delete.
WITH erased AS (
  SELECT id FROM (
    SELECT id, __op, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log
  ) WHERE rn = 1 AND __op = 'd'
), stored AS (
  SELECT 'customer_log' AS store, CAST(NULL AS DATE) AS dump_date, * FROM customer_log
  UNION ALL BY NAME
  SELECT 'customer_dumps' AS store, * FROM customer_dumps
)
SELECT store, dump_date, id,
       CASE WHEN gone THEN NULL ELSE email END AS email, CASE WHEN gone THEN NULL ELSE first_name END AS first_name,
       CASE WHEN gone THEN NULL ELSE last_name END AS last_name, CASE WHEN gone THEN NULL ELSE city END AS city,
       CASE WHEN gone THEN NULL ELSE country END AS country,
       tier, created_at, updated_at, __op, __table, __source_ts_ms, __deleted, __seq
FROM (SELECT *, id IN (SELECT id FROM erased) AS gone FROM stored)
