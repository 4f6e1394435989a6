-- Share of booked orders later cancelled, per category at booking time.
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
),
canc AS (SELECT DISTINCT id FROM order_log WHERE status = 'CANCELLED' AND __op IS DISTINCT FROM 'd')
SELECT category, count(*) AS orders, count(canc.id) AS cancelled, count(canc.id) / count(*) AS cancel_rate
FROM cat LEFT JOIN canc ON canc.id = cat.id GROUP BY category
