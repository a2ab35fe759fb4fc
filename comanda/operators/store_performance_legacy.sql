-- Top ten stores by completed revenue, rate over all their orders.
WITH s AS (
  SELECT store_id,
         SUM(total_amount) FILTER (WHERE sale_status_desc = 'COMPLETED') AS revenue,
         COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS orders,
         COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS cancelled,
         COUNT(*) AS total
  FROM sale_orders GROUP BY store_id)
SELECT s.store_id, st.name AS store_name, st.city, st.state,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(s.orders AS BIGINT) AS orders,
       COALESCE(CAST(s.revenue AS DOUBLE) / NULLIF(s.orders, 0), 0) AS avg_ticket,
       CAST(s.cancelled AS BIGINT) AS cancelled,
       100.0 * s.cancelled / s.total AS cancellation_rate
FROM s LEFT JOIN stores st ON st.id = s.store_id
ORDER BY COALESCE(s.revenue, 0) DESC, s.store_id
LIMIT 10
