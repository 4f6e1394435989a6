-- Booked orders and revenue per UTC day of created_at and customer tier as of the booking.
WITH booked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn
    FROM order_log WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED'
  ) WHERE rn = 1
),
cust AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __source_ts_ms ORDER BY __seq DESC) AS rn FROM customer_log
  ) WHERE rn = 1
),
j AS (
  SELECT b.*, CASE WHEN c.id IS NULL OR c.__op IS NOT DISTINCT FROM 'd' THEN 'UNKNOWN' ELSE coalesce(c.tier, 'UNKNOWN') END AS tier_at
  FROM booked b ASOF LEFT JOIN cust c ON b.customer_id = c.id AND b.__source_ts_ms >= c.__source_ts_ms
)
SELECT CAST(created_at AS DATE) AS order_date, tier_at AS tier, count(*) AS order_count,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue
FROM j WHERE created_at IS NOT NULL GROUP BY ALL
