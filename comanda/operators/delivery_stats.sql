-- Delivery count, fastest, slowest and mean minutes.
WITH d AS (SELECT CAST(delivery_seconds AS DOUBLE) / 60 AS m FROM sale_orders WHERE delivery_seconds IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS total_deliveries, COALESCE(MIN(m), 0) AS fastest_minutes,
       COALESCE(MAX(m), 0) AS slowest_minutes, COALESCE(AVG(m), 0) AS avg_minutes
FROM d
