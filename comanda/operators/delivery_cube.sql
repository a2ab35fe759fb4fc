-- Delivery cube of completed delivered orders by day and area.
SELECT CAST(s.created_at AS DATE) AS day, a.city, a.neighborhood,
       CAST(COUNT(DISTINCT s.id) AS BIGINT) AS deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes,
       AVG(CAST(s.production_seconds AS DOUBLE) / 60) AS avg_production_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_delivery_minutes
FROM sale_orders s LEFT JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.sale_status_desc = 'COMPLETED' AND s.delivery_seconds IS NOT NULL
GROUP BY 1, 2, 3
