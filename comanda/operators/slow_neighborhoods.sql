-- Neighborhoods with the slowest mean delivery, at least five orders.
SELECT a.neighborhood, AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_minutes,
       CAST(COUNT(DISTINCT s.id) AS BIGINT) AS deliveries,
       MIN(CAST(s.delivery_seconds AS DOUBLE) / 60) AS min_minutes,
       MAX(CAST(s.delivery_seconds AS DOUBLE) / 60) AS max_minutes
FROM sale_orders s JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.sale_status_desc = 'COMPLETED' AND s.delivery_seconds > 0
  AND a.neighborhood IS NOT NULL AND length(a.neighborhood) > 3
GROUP BY a.neighborhood
HAVING COUNT(DISTINCT s.id) >= 5
ORDER BY avg_minutes DESC, a.neighborhood
LIMIT 10
