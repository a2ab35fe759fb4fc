-- Stores with the slowest mean delivery.
SELECT s.store_id, st.name AS store_name, CAST(COUNT(*) AS BIGINT) AS deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_minutes
FROM sale_orders s JOIN stores st ON st.id = s.store_id
WHERE s.delivery_seconds IS NOT NULL
GROUP BY s.store_id, st.name
ORDER BY avg_minutes DESC, s.store_id
LIMIT 10
