-- First time each order reached each status.
WITH e AS (SELECT * FROM order_log WHERE __op IS DISTINCT FROM 'd' AND status IS NOT NULL)
SELECT id AS order_id, first(created_at ORDER BY __source_ts_ms, __seq) AS created_at,
  (epoch_ms(min(__source_ts_ms) FILTER (WHERE status = 'PLACED')) AT TIME ZONE 'UTC') AS placed_at,
  (epoch_ms(min(__source_ts_ms) FILTER (WHERE status = 'CONFIRMED')) AT TIME ZONE 'UTC') AS confirmed_at,
  (epoch_ms(min(__source_ts_ms) FILTER (WHERE status = 'SHIPPED')) AT TIME ZONE 'UTC') AS shipped_at,
  (epoch_ms(min(__source_ts_ms) FILTER (WHERE status = 'DELIVERED')) AT TIME ZONE 'UTC') AS delivered_at,
  (epoch_ms(min(__source_ts_ms) FILTER (WHERE status = 'CANCELLED')) AT TIME ZONE 'UTC') AS cancelled_at
FROM e GROUP BY id
