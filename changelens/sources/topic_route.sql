-- Events of allow-listed tables with their topic name.
SELECT DISTINCT 'cdc.ecommerce.' || __table AS topic, id, __op, __source_ts_ms, __seq FROM order_log WHERE __table IN ('orders','customers','products')
UNION ALL
SELECT DISTINCT 'cdc.ecommerce.' || __table, id, __op, __source_ts_ms, __seq FROM customer_log WHERE __table IN ('orders','customers','products')
UNION ALL
SELECT DISTINCT 'cdc.ecommerce.' || __table, id, __op, __source_ts_ms, __seq FROM product_log WHERE __table IN ('orders','customers','products')
