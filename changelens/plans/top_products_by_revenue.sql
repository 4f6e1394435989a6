-- The ten products with the highest booked revenue.
WITH booked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1
),
p AS (
  SELECT product_id, CAST(sum(total_amount) AS DOUBLE) AS revenue, count(*) AS order_count
  FROM booked WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank, product_id, revenue, order_count
FROM p ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
