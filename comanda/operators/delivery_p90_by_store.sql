-- p90 delivery minutes of every store with deliveries.
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS deliveries,
       quantile_cont(CAST(delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_minutes
FROM sale_orders WHERE delivery_seconds IS NOT NULL
GROUP BY store_id
