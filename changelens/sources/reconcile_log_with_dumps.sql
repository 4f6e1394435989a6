-- Customers rebuilt from the log as of 00:00 UTC of each dump date, against the dump's own rows.
WITH dates AS (SELECT DISTINCT dump_date FROM customer_dumps),
logged AS (
  SELECT * FROM (
    SELECT d.dump_date, l.*, row_number() OVER (PARTITION BY d.dump_date, l.id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn
    FROM dates d JOIN customer_log l ON l.__source_ts_ms < epoch_ms(CAST(d.dump_date AS TIMESTAMP))
  ) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'
),
dumped AS (SELECT DISTINCT * FROM customer_dumps),
pairs AS (
  SELECT coalesce(l.dump_date, d.dump_date) AS dump_date, coalesce(l.id, d.id) AS id,
         CASE WHEN l.id IS NULL THEN ['missing_in_log'] WHEN d.id IS NULL THEN ['missing_in_dump'] ELSE [
           CASE WHEN l.email IS DISTINCT FROM d.email THEN 'differs:email' END,
           CASE WHEN l.first_name IS DISTINCT FROM d.first_name THEN 'differs:first_name' END,
           CASE WHEN l.last_name IS DISTINCT FROM d.last_name THEN 'differs:last_name' END,
           CASE WHEN l.city IS DISTINCT FROM d.city THEN 'differs:city' END,
           CASE WHEN l.country IS DISTINCT FROM d.country THEN 'differs:country' END,
           CASE WHEN l.tier IS DISTINCT FROM d.tier THEN 'differs:tier' END,
           CASE WHEN l.created_at IS DISTINCT FROM d.created_at THEN 'differs:created_at' END,
           CASE WHEN l.updated_at IS DISTINCT FROM d.updated_at THEN 'differs:updated_at' END] END AS issues
  FROM logged l FULL JOIN dumped d ON l.dump_date = d.dump_date AND l.id = d.id
)
SELECT dump_date, id, issue FROM (SELECT dump_date, id, unnest(issues) AS issue FROM pairs) WHERE issue IS NOT NULL
