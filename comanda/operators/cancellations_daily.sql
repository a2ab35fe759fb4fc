-- Cancelled and total orders per day.
SELECT CAST(created_at AS DATE) AS bucket_day,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS BIGINT) AS canceled,
       CAST(COUNT(*) AS BIGINT) AS total,
       100.0 * COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') / COUNT(*) AS cancellation_rate
FROM sale_orders GROUP BY 1
