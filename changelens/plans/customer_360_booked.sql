-- Lifetime totals of each customer's bookings with the customer's last known row (computed_at left out).
WITH booked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1 AND customer_id IS NOT NULL
),
totals AS (
  SELECT customer_id, sum(total_amount) AS spend, count(*) AS orders, count(total_amount) AS amounts,
         max(created_at) AS last_order_time,
         arg_max(channel, (__source_ts_ms, __seq)) FILTER (WHERE channel IS NOT NULL) AS preferred_channel
  FROM booked GROUP BY customer_id
),
last_cust AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log
  ) WHERE rn = 1
)
SELECT t.customer_id, c.email, c.first_name || ' ' || c.last_name AS full_name, c.city, c.tier,
       CAST(t.spend AS DOUBLE) AS total_spend, t.orders AS order_count,
       CAST(t.spend AS DOUBLE) / nullif(t.amounts, 0) AS avg_order_value, t.last_order_time, t.preferred_channel
FROM totals t JOIN last_cust c ON c.id = t.customer_id
