-- Revenue and orders per unshifted day over all orders.
SELECT CAST(created_at AS DATE) AS sale_date, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders GROUP BY 1
