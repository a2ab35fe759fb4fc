-- Per-store scorecard with completed prep time.
WITH s AS (
  SELECT store_id,
         SUM(total_amount) FILTER (WHERE sale_status_desc = 'COMPLETED') AS revenue,
         COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS orders,
         COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS cancelled,
         AVG(CAST(production_seconds AS DOUBLE) / 60) FILTER (WHERE sale_status_desc = 'COMPLETED') AS avg_prep,
         quantile_cont(CAST(production_seconds AS DOUBLE) / 60, 0.9) FILTER (WHERE sale_status_desc = 'COMPLETED') AS p90_prep
  FROM sale_orders GROUP BY store_id)
SELECT s.store_id, st.name AS store_name, st.city, st.state,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(s.orders AS BIGINT) AS orders,
       COALESCE(CAST(s.revenue AS DOUBLE) / NULLIF(s.orders, 0), 0) AS avg_ticket,
       CAST(s.cancelled AS BIGINT) AS cancelled,
       COALESCE(100.0 * s.cancelled / NULLIF(s.orders + s.cancelled, 0), 0) AS cancellation_rate,
       COALESCE(s.avg_prep, 0) AS avg_prep_minutes,
       COALESCE(s.p90_prep, 0) AS p90_prep_minutes
FROM s LEFT JOIN stores st ON st.id = s.store_id
