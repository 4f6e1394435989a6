-- Intervals with logged stock at zero, per product.
WITH e AS (SELECT DISTINCT * FROM product_log WHERE __op IS DISTINCT FROM 'd' AND stock IS NOT NULL),
w AS (
  SELECT *, lag(stock) OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS prev,
         min(CASE WHEN stock > 0 THEN __source_ts_ms END) OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_ms
  FROM e
)
SELECT id AS product_id, __seq AS start_seq, (epoch_ms(__source_ts_ms) AT TIME ZONE 'UTC') AS start_time,
       CASE WHEN end_ms IS NOT NULL THEN (epoch_ms(end_ms) AT TIME ZONE 'UTC') END AS end_time
FROM w WHERE stock = 0 AND (prev IS NULL OR prev > 0)
