-- Running per-customer totals after each booking, in event order.
WITH b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT customer_id, id AS order_id, (epoch_ms(__source_ts_ms) AT TIME ZONE 'UTC') AS event_time,
  CAST(sum(total_amount) OVER w AS DOUBLE) AS running_spend, count(*) OVER w AS running_count,
  CAST(sum(total_amount) OVER w AS DOUBLE) / nullif(count(total_amount) OVER w, 0) AS running_avg,
  max(created_at) OVER w AS last_order_time,
  last_value(channel IGNORE NULLS) OVER w AS preferred_channel
FROM b
WINDOW w AS (PARTITION BY customer_id ORDER BY __source_ts_ms, __seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
