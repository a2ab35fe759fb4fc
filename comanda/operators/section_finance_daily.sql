-- Daily completed gross revenue, net revenue and orders.
SELECT CAST(created_at AS DATE) AS date, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(SUM(total_amount) - COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS net_revenue,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders WHERE sale_status_desc = 'COMPLETED'
GROUP BY 1
