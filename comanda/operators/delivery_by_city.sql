-- Cities with most deliveries (address rows fan out).
SELECT a.city, CAST(COUNT(*) AS BIGINT) AS total_deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_delivery_minutes
FROM sale_orders s JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.delivery_seconds IS NOT NULL
GROUP BY a.city
ORDER BY total_deliveries DESC, a.city ASC NULLS FIRST
LIMIT 10
