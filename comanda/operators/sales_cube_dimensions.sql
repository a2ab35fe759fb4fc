-- The order cube's measures for every member of six dimensions.
WITH m AS (
SELECT 'status' AS dimension, sale_status_desc AS member, * FROM sale_orders
UNION ALL SELECT 'store' AS dimension, CAST(store_id AS VARCHAR) AS member, * FROM sale_orders
UNION ALL SELECT 'channel' AS dimension, CAST(channel_id AS VARCHAR) AS member, * FROM sale_orders
UNION ALL SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS member, * FROM sale_orders
UNION ALL SELECT 'discount_reason' AS dimension, discount_reason AS member, * FROM sale_orders
UNION ALL SELECT 'origin' AS dimension, origin AS member, * FROM sale_orders)
SELECT dimension, member, CAST(COUNT(*) AS BIGINT) AS count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(SUM(total_amount_items) AS DECIMAL(20,2)) AS total_items_value, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS average_ticket,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS BIGINT) AS completed_orders,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS BIGINT) AS cancelled_orders
FROM m GROUP BY 1, 2
