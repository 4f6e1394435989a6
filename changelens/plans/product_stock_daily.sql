-- Each product's logged stock at the end of each UTC day while it exists (brute force over days).
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM (
    SELECT CAST(epoch_ms(min(__source_ts_ms)) AS DATE) AS lo, CAST(epoch_ms(max(__source_ts_ms)) AS DATE) AS hi FROM product_log
  ), range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
state AS (
  SELECT days.d, p.id, first(p.stock ORDER BY p.__source_ts_ms DESC, p.__seq DESC) AS stock,
         first(coalesce(p.__op, '') ORDER BY p.__source_ts_ms DESC, p.__seq DESC) AS op
  FROM days JOIN product_log p ON p.__source_ts_ms < epoch_ms(CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY)
  GROUP BY days.d, p.id
)
SELECT d AS day, id AS product_id, stock FROM state WHERE op <> 'd'
