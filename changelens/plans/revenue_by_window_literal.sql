-- Every passing order row joined to every product row of its product id, per window and category.
SELECT (make_timestamp((epoch_us(o.created_at) // 300000000) * 300000000) AT TIME ZONE 'UTC') AS window_start, (make_timestamp((epoch_us(o.created_at) // 300000000) * 300000000 + 300000000) AT TIME ZONE 'UTC') AS window_end,
       coalesce(p.category, 'UNKNOWN') AS category, count(*) AS order_count,
       CAST(sum(o.total_amount) AS DOUBLE) AS total_revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.total_amount), 0) AS avg_order_value
FROM order_log o LEFT JOIN product_log p ON o.product_id = p.id
WHERE o.__op IS NOT NULL AND o.__op <> 'd' AND o.status IS NOT NULL AND o.status <> 'CANCELLED' AND o.created_at IS NOT NULL
GROUP BY ALL
