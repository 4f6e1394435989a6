-- Current orders whose customer or product is not current.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM order_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'), c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'), p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM product_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd')
SELECT o.id AS order_id, 'customer' AS missing, o.customer_id, o.product_id FROM o
WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT id FROM c)
UNION ALL
SELECT o.id, 'product', o.customer_id, o.product_id FROM o
WHERE o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT id FROM p)
