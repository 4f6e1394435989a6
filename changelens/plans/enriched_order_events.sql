-- One enriched document per non-delete order event, with the customer state as of the event.
WITH ev AS (SELECT DISTINCT * FROM order_log WHERE __op IS DISTINCT FROM 'd'),
cust AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __source_ts_ms ORDER BY __seq DESC) AS rn FROM customer_log
  ) WHERE rn = 1
),
j AS (
  SELECT o.*, c.id AS c_id, c.__op AS c_op, c.email AS c_email, c.first_name AS c_first, c.last_name AS c_last,
         c.city AS c_city, c.country AS c_country, c.tier AS c_tier
  FROM ev o ASOF LEFT JOIN cust c ON o.customer_id = c.id AND o.__source_ts_ms >= c.__source_ts_ms
)
SELECT __seq AS seq, id AS order_id, order_ref, coalesce(product_id, 0) AS product_id, coalesce(quantity, 0) AS quantity,
       coalesce(CAST(total_amount AS DOUBLE), 0.0) AS total_amount, coalesce(currency, 'AED') AS currency,
       coalesce(status, '') AS status, coalesce(channel, '') AS channel, (epoch_ms(__source_ts_ms) AT TIME ZONE 'UTC') AS event_time,
       CASE WHEN c_id IS NOT NULL AND c_op IS DISTINCT FROM 'd' THEN coalesce(c_email, '') END AS customer_email,
       CASE WHEN c_id IS NOT NULL AND c_op IS DISTINCT FROM 'd' THEN coalesce(c_first, '') || ' ' || coalesce(c_last, '') END AS customer_name,
       CASE WHEN c_id IS NOT NULL AND c_op IS DISTINCT FROM 'd' THEN coalesce(c_city, '') END AS customer_city,
       CASE WHEN c_id IS NOT NULL AND c_op IS DISTINCT FROM 'd' THEN coalesce(c_country, '') END AS customer_country,
       CASE WHEN c_id IS NOT NULL AND c_op IS DISTINCT FROM 'd' THEN coalesce(c_tier, '') END AS customer_tier
FROM j
