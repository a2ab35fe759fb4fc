-- Revenue and orders per unshifted weekday, 0 = Sunday.
SELECT CAST(dayofweek(created_at) AS INTEGER) AS weekday, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders GROUP BY 1
