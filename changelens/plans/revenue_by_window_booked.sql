-- Bookings per 5-minute window of created_at and product category as of the booking.
WITH booked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1
),
prod AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __source_ts_ms ORDER BY __seq DESC) AS rn FROM product_log
  ) WHERE rn = 1
),
cat AS (
  SELECT b.*, CASE WHEN p.id IS NULL OR p.__op IS NOT DISTINCT FROM 'd' THEN 'UNKNOWN' ELSE coalesce(p.category, 'UNKNOWN') END AS category
  FROM booked b ASOF LEFT JOIN prod p ON b.product_id = p.id AND b.__source_ts_ms >= p.__source_ts_ms
)
SELECT (make_timestamp((epoch_us(created_at) // 300000000) * 300000000) AT TIME ZONE 'UTC') AS window_start, (make_timestamp((epoch_us(created_at) // 300000000) * 300000000 + 300000000) AT TIME ZONE 'UTC') AS window_end, category,
       count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
FROM cat WHERE created_at IS NOT NULL
GROUP BY ALL
