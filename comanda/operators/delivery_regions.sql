-- The fifty busiest areas with mean, p50 and p90.
SELECT a.city, a.neighborhood, CAST(COUNT(*) AS BIGINT) AS deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.5) AS p50_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_minutes
FROM sale_orders s JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.delivery_seconds IS NOT NULL
GROUP BY a.city, a.neighborhood
ORDER BY deliveries DESC, a.city ASC NULLS FIRST, a.neighborhood ASC NULLS FIRST
LIMIT 50
