-- Bookings per 5-minute window and sales channel.
WITH booked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1
)
SELECT (make_timestamp((epoch_us(created_at) // 300000000) * 300000000) AT TIME ZONE 'UTC') AS window_start, (make_timestamp((epoch_us(created_at) // 300000000) * 300000000 + 300000000) AT TIME ZONE 'UTC') AS window_end, channel,
       count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) AS total_revenue
FROM booked WHERE created_at IS NOT NULL GROUP BY ALL
