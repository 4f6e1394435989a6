-- Business-key values held by more than one current id.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM order_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'), c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'), p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM product_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd')
SELECT 'customers' AS source_table, 'email' AS column_name, email AS value, count(DISTINCT id) AS id_count, min(id) AS min_id, max(id) AS max_id
FROM c WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'products', 'sku', sku, count(DISTINCT id), min(id), max(id) FROM p WHERE sku IS NOT NULL GROUP BY sku HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'orders', 'order_ref', order_ref, count(DISTINCT id), min(id), max(id) FROM o WHERE order_ref IS NOT NULL GROUP BY order_ref HAVING count(DISTINCT id) > 1
