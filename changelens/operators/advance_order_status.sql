-- Fulfilment scans applied one step each, in scan order, to the current orders.
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM order_log) WHERE rn = 1 AND __op IS DISTINCT FROM 'd'),
t AS (SELECT DISTINCT * FROM status_ticks),
k AS (SELECT order_id, count(*) AS n, list(ticked_at ORDER BY ticked_at, tick_id) AS times FROM t GROUP BY order_id),
s AS (
  SELECT o.id, o.status, o.updated_at, coalesce(k.n, 0) AS n, k.times,
         list_position(['PLACED','CONFIRMED','SHIPPED','DELIVERED'], o.status) - 1 AS step
  FROM o LEFT JOIN k ON k.order_id = o.id
),
a AS (SELECT *, CASE WHEN step >= 0 THEN least(n, 3 - step) ELSE 0 END AS adv FROM s)
SELECT id, status AS old_status,
       CASE WHEN adv > 0 THEN ['PLACED','CONFIRMED','SHIPPED','DELIVERED'][step + adv + 1] ELSE status END AS status,
       CAST(adv AS INTEGER) AS advances,
       CASE WHEN adv > 0 THEN times[adv] ELSE updated_at END AS updated_at
FROM a
