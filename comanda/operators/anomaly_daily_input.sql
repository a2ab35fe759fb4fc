-- Completed revenue and orders per day, store and channel.
SELECT CAST(created_at AS DATE) AS day, store_id, channel_id,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders WHERE sale_status_desc = 'COMPLETED'
GROUP BY 1, 2, 3
