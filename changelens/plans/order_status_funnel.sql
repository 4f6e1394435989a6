-- Booked orders per UTC booking day and how many ever reached each later status.
WITH per_order AS (
  SELECT id,
         min((__source_ts_ms, __seq)) FILTER (WHERE __op IS NOT NULL AND __op <> 'd' AND status IS NOT NULL AND status <> 'CANCELLED') AS booked,
         max(CASE WHEN __op IS DISTINCT FROM 'd' AND status = 'CONFIRMED' THEN 1 ELSE 0 END) AS confirmed,
         max(CASE WHEN __op IS DISTINCT FROM 'd' AND status = 'SHIPPED' THEN 1 ELSE 0 END) AS shipped,
         max(CASE WHEN __op IS DISTINCT FROM 'd' AND status = 'DELIVERED' THEN 1 ELSE 0 END) AS delivered,
         max(CASE WHEN __op IS DISTINCT FROM 'd' AND status = 'CANCELLED' THEN 1 ELSE 0 END) AS cancelled
  FROM order_log GROUP BY id
)
SELECT CAST(epoch_ms(booked[1]) AS DATE) AS booking_date, count(*) AS booked,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(shipped) AS BIGINT) AS shipped,
       CAST(sum(delivered) AS BIGINT) AS delivered, CAST(sum(cancelled) AS BIGINT) AS cancelled
FROM per_order WHERE booked IS NOT NULL GROUP BY 1
