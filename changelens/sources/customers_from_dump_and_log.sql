-- The latest dump plus each id's last log event from the dump time on.
WITH d AS (SELECT max(dump_date) AS dd FROM customer_dumps),
base AS (SELECT c.* EXCLUDE (dump_date) FROM customer_dumps c, d WHERE c.dump_date = d.dd),
tail AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn
    FROM customer_log l, d WHERE l.__source_ts_ms >= epoch_ms(CAST(d.dd AS TIMESTAMP))
  ) WHERE rn = 1
)
SELECT * FROM base WHERE id NOT IN (SELECT id FROM tail)
UNION ALL
SELECT id, email, first_name, last_name, city, country, tier, created_at, updated_at FROM tail WHERE __op IS DISTINCT FROM 'd'
