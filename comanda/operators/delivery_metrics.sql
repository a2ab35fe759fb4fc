-- Delivery summary over all statuses with a 60-minute target.
WITH d AS (SELECT CAST(delivery_seconds AS DOUBLE) / 60 AS m FROM sale_orders WHERE delivery_seconds IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS total_deliveries,
       COALESCE(AVG(m), 0) AS avg_delivery_minutes,
       COALESCE(quantile_cont(m, 0.5), 0) AS p50_delivery_minutes,
       COALESCE(quantile_cont(m, 0.9), 0) AS p90_delivery_minutes,
       COALESCE(quantile_cont(m, 0.95), 0) AS p95_delivery_minutes,
       CAST(COUNT(*) FILTER (WHERE m <= 60) AS BIGINT) AS within_sla_count,
       COALESCE(100.0 * COUNT(*) FILTER (WHERE m <= 60) / NULLIF(COUNT(*), 0), 0) AS within_sla_pct
FROM d
