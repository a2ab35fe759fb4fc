-- Per-store completed preparation time with cancellations over all orders.
WITH s AS (
  SELECT store_id,
         AVG(CAST(production_seconds AS DOUBLE) / 60) FILTER (WHERE sale_status_desc = 'COMPLETED') AS avg_prep,
         quantile_cont(CAST(production_seconds AS DOUBLE) / 60, 0.9) FILTER (WHERE sale_status_desc = 'COMPLETED') AS p90_prep,
         COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS orders,
         COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS cancelled,
         COUNT(*) AS total
  FROM sale_orders GROUP BY store_id)
SELECT s.store_id, st.name AS store_name, s.avg_prep AS avg_prep_minutes, s.p90_prep AS p90_prep_minutes,
       CAST(s.orders AS BIGINT) AS orders, CAST(s.cancelled AS BIGINT) AS cancelled,
       100.0 * s.cancelled / s.total AS cancellation_rate
FROM s LEFT JOIN stores st ON st.id = s.store_id
