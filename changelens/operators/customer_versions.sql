-- Validity intervals: one row per non-delete event, valid until the id's next event of any kind.
WITH e AS (SELECT DISTINCT * FROM customer_log),
w AS (SELECT *, lead(__source_ts_ms) OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS nxt FROM e)
SELECT id, email, first_name, last_name, city, country, tier, __seq AS seq, (epoch_ms(__source_ts_ms) AT TIME ZONE 'UTC') AS valid_from,
       CASE WHEN nxt IS NOT NULL THEN (epoch_ms(nxt) AT TIME ZONE 'UTC') END AS valid_to
FROM w WHERE __op IS DISTINCT FROM 'd'
