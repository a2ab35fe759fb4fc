-- Five day-area groups with the worst p90 on completed orders.
SELECT CAST(s.created_at AS DATE) AS bucket_day, a.city, a.neighborhood,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_delivery_minutes
FROM sale_orders s JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.delivery_seconds IS NOT NULL AND s.sale_status_desc = 'COMPLETED'
GROUP BY 1, 2, 3
ORDER BY p90_delivery_minutes DESC, deliveries DESC, bucket_day, a.city ASC NULLS FIRST, a.neighborhood ASC NULLS FIRST
LIMIT 5
