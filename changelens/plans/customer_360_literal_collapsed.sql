-- The literal group matching each customer's last customer event (computed_at left out).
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
),
last_cust AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log
  ) WHERE rn = 1
)
SELECT g.customer_id, g.email, g.first_name || ' ' || g.last_name AS full_name, g.city, g.tier, g.total_spend,
       g.order_count, g.avg_order_value, g.last_order_time, g.preferred_channel
FROM g JOIN last_cust l ON l.id = g.customer_id
  AND g.email IS NOT DISTINCT FROM l.email AND g.first_name IS NOT DISTINCT FROM l.first_name
  AND g.last_name IS NOT DISTINCT FROM l.last_name AND g.city IS NOT DISTINCT FROM l.city AND g.tier IS NOT DISTINCT FROM l.tier
