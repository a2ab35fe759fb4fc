-- Order cube by day, store and channel.
SELECT CAST(created_at AS DATE) AS day, store_id, channel_id, CAST(COUNT(*) AS BIGINT) AS count,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(SUM(total_amount_items) AS DECIMAL(20,2)) AS total_items_value,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS average_ticket,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS BIGINT) AS completed_orders,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS BIGINT) AS cancelled_orders
FROM sale_orders GROUP BY 1, 2, 3
