-- Bookings whose customer or product first appears later or never, and whether that is within 24 hours.
WITH booked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn
    FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1
), cases AS (
  SELECT id AS order_id, 'customer' AS missing, customer_id AS parent_id, __source_ts_ms AS booked FROM booked
  UNION ALL
  SELECT id, 'product', product_id, __source_ts_ms FROM booked
), parents AS (
  SELECT 'customer' AS missing, id AS parent_id, min(__source_ts_ms) AS appeared FROM customer_log GROUP BY id
  UNION ALL
  SELECT 'product', id, min(__source_ts_ms) FROM product_log GROUP BY id
)
SELECT order_id, missing, parent_id, (epoch_ms(booked) AT TIME ZONE 'UTC') AS booked_at,
       CASE WHEN appeared <= booked + 86400000 THEN 'released'
            WHEN (SELECT max(__source_ts_ms) FROM order_log) > booked + 86400000 THEN 'expired'
            ELSE 'waiting' END AS outcome,
       CASE WHEN appeared <= booked + 86400000 THEN (epoch_ms(appeared) AT TIME ZONE 'UTC') END AS appeared_at
FROM cases LEFT JOIN parents USING (missing, parent_id)
WHERE parent_id IS NOT NULL AND (appeared IS NULL OR appeared > booked)
