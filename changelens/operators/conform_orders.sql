-- Column defaults and the generated total applied to every order event.
SELECT __seq, id, coalesce(quantity, 1) AS quantity, unit_price,
       CAST(coalesce(quantity, 1) * unit_price AS DECIMAL(12,2)) AS total_amount,
       coalesce(currency, 'AED') AS currency, coalesce(status, 'PLACED') AS status, coalesce(channel, 'WEB') AS channel
FROM (SELECT DISTINCT * FROM order_log)
