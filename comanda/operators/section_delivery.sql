-- Cities with the slowest p90, deliveries without an address as a null city.
SELECT a.city, quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS city_p90,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_delivery_time,
       CAST(COUNT(*) AS BIGINT) AS total_deliveries,
       CAST(COUNT(DISTINCT a.city) AS INTEGER) AS unique_cities
FROM sale_orders s LEFT JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.delivery_seconds IS NOT NULL
GROUP BY a.city
ORDER BY city_p90 DESC, a.city ASC NULLS FIRST
LIMIT 10
