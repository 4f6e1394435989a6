-- Latest value per (topic, partition, key); tombstones remove the key.
SELECT topic, partition, key, "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn FROM topic_records
) WHERE rn = 1 AND value IS NOT NULL
