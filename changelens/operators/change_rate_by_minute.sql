-- Distinct change events per source log, UTC minute and op.
WITH e AS (
  SELECT DISTINCT 'orders' AS source_table, __seq, __source_ts_ms, __op FROM order_log
  UNION ALL SELECT DISTINCT 'customers', __seq, __source_ts_ms, __op FROM customer_log
  UNION ALL SELECT DISTINCT 'products', __seq, __source_ts_ms, __op FROM product_log
)
SELECT source_table, (epoch_ms((__source_ts_ms // 60000) * 60000) AT TIME ZONE 'UTC') AS minute, __op AS op, count(*) AS events
FROM e GROUP BY ALL
