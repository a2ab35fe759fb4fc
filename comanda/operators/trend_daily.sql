-- Daily revenue, orders and ticket over all orders.
SELECT CAST(created_at AS DATE) AS sale_date, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM sale_orders GROUP BY 1
