-- Booked revenue and orders per category across all windows.
SELECT category, sum(total_revenue) AS total_revenue, CAST(sum(order_count) AS BIGINT) AS order_count FROM ({}) GROUP BY category
