-- The earliest customers dump as snapshot-read events.
SELECT id, email, first_name, last_name, city, country, tier, created_at, updated_at, 'r' AS __op, 'customers' AS __table,
       epoch_ms(CAST(dump_date AS TIMESTAMP)) AS __source_ts_ms, 'false' AS __deleted
FROM customer_dumps WHERE dump_date = (SELECT min(dump_date) FROM customer_dumps)
