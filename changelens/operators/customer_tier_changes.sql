-- Tier changes between consecutive non-delete customer events.
WITH e AS (SELECT DISTINCT * FROM customer_log WHERE __op IS DISTINCT FROM 'd'),
w AS (SELECT *, lag(tier) OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS n FROM e)
SELECT id, __seq AS seq, (epoch_ms(__source_ts_ms) AT TIME ZONE 'UTC') AS changed_at, prev AS old_tier, tier AS new_tier
FROM w WHERE n > 1 AND tier IS DISTINCT FROM prev
