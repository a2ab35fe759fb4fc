-- Delivery percentiles of completed orders per day, week, month and overall, for the chain, each store and each area.
WITH d AS (SELECT id, store_id, CAST(created_at AS DATE) AS day, CAST(delivery_seconds AS DOUBLE) / 60 AS m
           FROM sale_orders WHERE sale_status_desc = 'COMPLETED' AND delivery_seconds IS NOT NULL),
g AS (SELECT 'chain' AS level, CAST(NULL AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2, day, m FROM d
      UNION ALL SELECT 'store', CAST(store_id AS VARCHAR), NULL, day, m FROM d
      UNION ALL SELECT 'area', a.city, a.neighborhood, day, m FROM d JOIN delivery_addresses a ON a.sale_id = d.id),
p AS (SELECT 'day' AS period, day AS first_day, * FROM g
      UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), * FROM g
      UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM g
      UNION ALL SELECT 'all', NULL, * FROM g)
SELECT period, first_day, level, dim1, dim2, CAST(COUNT(*) AS BIGINT) AS deliveries, AVG(m) AS avg_minutes,
       quantile_cont(m, 0.5) AS p50_minutes, quantile_cont(m, 0.9) AS p90_minutes, quantile_cont(m, 0.95) AS p95_minutes
FROM p GROUP BY 1, 2, 3, 4, 5
