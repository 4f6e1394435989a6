-- New-order requests priced at the product's price as of the request.
WITH r AS (SELECT DISTINCT * FROM order_requests),
prod AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __source_ts_ms ORDER BY __seq DESC) AS rn FROM product_log
  ) WHERE rn = 1
),
j AS (
  SELECT r.*, p.id AS p_id, p.__op AS p_op, p.price AS p_price
  FROM r ASOF LEFT JOIN prod p ON r.product_id = p.id AND epoch_ms(r.requested_at) >= p.__source_ts_ms
)
SELECT request_id, customer_id, product_id, coalesce(quantity, 1) AS quantity, p_price AS unit_price,
       CAST(coalesce(quantity, 1) * p_price AS DECIMAL(12,2)) AS total_amount, 'AED' AS currency, 'PLACED' AS status,
       coalesce(channel, 'WEB') AS channel, requested_at AS created_at
FROM j WHERE p_id IS NOT NULL AND p_op IS DISTINCT FROM 'd' AND p_price IS NOT NULL
