-- Enriched orders with event_time in [2024-03-05, 2024-03-06) UTC.
SELECT * FROM ({}) WHERE event_time >= TIMESTAMPTZ '2024-03-05 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-06 00:00:00+00'
