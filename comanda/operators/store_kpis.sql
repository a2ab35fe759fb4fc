-- Chain totals over the store scorecard.
WITH s AS (
  SELECT store_id,
         COALESCE(SUM(total_amount) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS revenue,
         COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS orders,
         COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS cancelled
  FROM sale_orders GROUP BY store_id)
SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS total_orders,
       COALESCE(CAST(SUM(revenue) AS DOUBLE) / NULLIF(SUM(orders), 0), 0) AS avg_ticket,
       CAST(COALESCE(SUM(cancelled), 0) AS BIGINT) AS total_cancelled,
       COALESCE(100.0 * SUM(cancelled) / NULLIF(SUM(orders) + SUM(cancelled), 0), 0) AS cancellation_rate,
       CAST(COUNT(*) AS BIGINT) AS stores
FROM s
