-- One row per distinct delivery offset of the order log.
SELECT DISTINCT * FROM order_log
