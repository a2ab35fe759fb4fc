-- Delivery percentiles over all statuses with a 45-minute target.
WITH d AS (SELECT CAST(delivery_seconds AS DOUBLE) / 60 AS m FROM sale_orders WHERE delivery_seconds IS NOT NULL)
SELECT COALESCE(AVG(m), 0) AS avg_minutes,
       COALESCE(quantile_cont(m, 0.5), 0) AS p50_minutes,
       COALESCE(quantile_cont(m, 0.9), 0) AS p90_minutes,
       COALESCE(quantile_cont(m, 0.95), 0) AS p95_minutes,
       COALESCE(100.0 * COUNT(*) FILTER (WHERE m <= 45) / NULLIF(COUNT(*), 0), 0) AS within_sla_pct
FROM d
