-- Documents that differ between the index loaded at 2024-03-08 00:00 UTC and one over all events.
WITH old_index AS (
  WITH order_log AS (SELECT * FROM main.order_log WHERE __source_ts_ms < 1709856000000),
  customer_log AS (SELECT * FROM main.customer_log WHERE __source_ts_ms < 1709856000000)
  SELECT * FROM ({0}) WHERE order_id IN (
    SELECT id FROM order_log GROUP BY id HAVING arg_max(coalesce(__op, 'u'), (__source_ts_ms, __seq)) <> 'd')
),
new_index AS (
  SELECT * FROM ({0}) WHERE order_id IN (
    SELECT id FROM order_log GROUP BY id HAVING arg_max(coalesce(__op, 'u'), (__source_ts_ms, __seq)) <> 'd')
)
SELECT 'index' AS action, * FROM (SELECT * FROM new_index EXCEPT SELECT * FROM old_index)
UNION ALL BY NAME
SELECT 'delete' AS action, order_id FROM old_index WHERE order_id NOT IN (SELECT order_id FROM new_index)
