-- Ten stores with the highest cancellation rate.
SELECT s.store_id, st.name AS store_name,
       AVG(CAST(s.production_seconds AS DOUBLE) / 60) FILTER (WHERE s.sale_status_desc = 'COMPLETED') AS avg_prep_time,
       CAST(COUNT(*) FILTER (WHERE s.sale_status_desc = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       100.0 * COUNT(*) FILTER (WHERE s.sale_status_desc = 'CANCELLED') / COUNT(*) AS cancellation_rate
FROM sale_orders s JOIN stores st ON st.id = s.store_id
GROUP BY s.store_id, st.name
ORDER BY cancellation_rate DESC, s.store_id
LIMIT 10
