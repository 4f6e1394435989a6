-- NOT NULL, enumeration and length rules broken by each change-event image.
WITH o AS (SELECT DISTINCT * FROM order_log), c AS (SELECT DISTINCT * FROM customer_log), p AS (SELECT DISTINCT * FROM product_log),
r AS (
  SELECT 'orders' AS source_table, __seq AS seq, id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN order_ref IS NULL THEN 'not_null:order_ref' END,
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' END, CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END,
    CASE WHEN currency IS NULL THEN 'not_null:currency' END, CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN channel IS NULL THEN 'not_null:channel' END,
    CASE WHEN status NOT IN ('PLACED','CONFIRMED','SHIPPED','DELIVERED','CANCELLED') THEN 'enum:status' END,
    CASE WHEN channel NOT IN ('WEB','MOBILE','STORE') THEN 'enum:channel' END,
    CASE WHEN length(order_ref) > 36 THEN 'length:order_ref' END, CASE WHEN length(currency) > 3 THEN 'length:currency' END
  ]) AS rule FROM o
  UNION ALL
  SELECT 'customers', __seq, id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN first_name IS NULL THEN 'not_null:first_name' END, CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN city IS NULL THEN 'not_null:city' END, CASE WHEN country IS NULL THEN 'not_null:country' END,
    CASE WHEN tier IS NULL THEN 'not_null:tier' END,
    CASE WHEN tier NOT IN ('STANDARD','SILVER','GOLD','PLATINUM') THEN 'enum:tier' END,
    CASE WHEN length(email) > 255 THEN 'length:email' END, CASE WHEN length(first_name) > 100 THEN 'length:first_name' END,
    CASE WHEN length(last_name) > 100 THEN 'length:last_name' END, CASE WHEN length(city) > 100 THEN 'length:city' END,
    CASE WHEN length(country) > 100 THEN 'length:country' END
  ]) FROM c
  UNION ALL
  SELECT 'products', __seq, id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN sku IS NULL THEN 'not_null:sku' END,
    CASE WHEN name IS NULL THEN 'not_null:name' END, CASE WHEN category IS NULL THEN 'not_null:category' END,
    CASE WHEN price IS NULL THEN 'not_null:price' END, CASE WHEN stock IS NULL THEN 'not_null:stock' END,
    CASE WHEN category NOT IN ('ELECTRONICS','GROCERY','FASHION','HOME','TRAVEL','OTHER') THEN 'enum:category' END,
    CASE WHEN length(sku) > 50 THEN 'length:sku' END, CASE WHEN length(name) > 255 THEN 'length:name' END
  ]) FROM p
)
SELECT * FROM r WHERE rule IS NOT NULL
