-- Enriched orders whose customer tier is exactly GOLD.
SELECT * FROM ({}) WHERE customer_tier = 'GOLD'
