-- Weekly revenue and orders, weeks from Monday.
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders GROUP BY 1
