-- Customer 360 at the end of each UTC day, recomputed from scratch for every day (brute force).
WITH bounds AS (
  SELECT CAST(epoch_ms(min(__source_ts_ms)) AS DATE) AS lo, CAST(epoch_ms(max(__source_ts_ms)) AS DATE) AS hi FROM order_log
),
days AS (SELECT CAST(d AS DATE) AS d FROM bounds, range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
booked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn
    FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1 AND customer_id IS NOT NULL
),
totals AS (
  SELECT days.d, b.customer_id, CAST(sum(b.total_amount) AS DOUBLE) AS total_spend, count(*) AS order_count,
         max(b.created_at) AS last_order_time,
         arg_max(b.channel, (b.__source_ts_ms, b.__seq)) FILTER (WHERE b.channel IS NOT NULL) AS preferred_channel
  FROM days JOIN booked b ON b.__source_ts_ms < epoch_ms(CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY)
  GROUP BY days.d, b.customer_id
),
cust AS (
  SELECT days.d, c.id, first(c.tier ORDER BY c.__source_ts_ms DESC, c.__seq DESC) AS tier
  FROM days JOIN customer_log c ON c.__source_ts_ms < epoch_ms(CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY)
  GROUP BY days.d, c.id
)
SELECT t.d AS as_of_date, t.customer_id, c.tier, t.total_spend, t.order_count, t.last_order_time, t.preferred_channel
FROM totals t JOIN cust c ON c.d = t.d AND c.id = t.customer_id
