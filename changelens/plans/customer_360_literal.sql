-- Every passing order row joined to every customer row, grouped by the customer attributes (computed_at left out).
WITH j AS (
  SELECT o.customer_id, c.email, c.first_name, c.last_name, c.city, c.tier, o.total_amount, o.created_at, o.channel,
         o.__source_ts_ms, o.__seq
  FROM order_log o JOIN customer_log c ON c.id = o.customer_id
  WHERE o.__op IS NOT NULL AND o.__op <> 'd' AND o.status IS NOT NULL AND o.status <> 'CANCELLED'
),
g AS (
  SELECT customer_id, email, first_name, last_name, city, tier,
         CAST(sum(total_amount) AS DOUBLE) AS total_spend, count(*) AS order_count,
         CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
         max(created_at) AS last_order_time,
         arg_max(channel, (__source_ts_ms, __seq)) FILTER (WHERE channel IS NOT NULL) AS preferred_channel
  FROM j GROUP BY customer_id, email, first_name, last_name, city, tier
)
SELECT customer_id, email, first_name || ' ' || last_name AS full_name, city, tier, total_spend, order_count,
       avg_order_value, last_order_time, preferred_channel
FROM g
