-- Each order's booking: its first event, by (commit time, offset), that is neither a delete nor cancelled.
SELECT id AS order_id, customer_id, product_id, total_amount, status, channel, created_at,
       (epoch_ms(__source_ts_ms) AT TIME ZONE 'UTC') AS booked_at, __seq AS seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn
  FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
) WHERE rn = 1
