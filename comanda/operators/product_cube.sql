-- Product-sales cube of completed orders by day and product.
SELECT CAST(s.created_at AS DATE) AS day, l.product_id, p.name AS product_name,
       SUM(l.quantity) AS quantity, SUM(l.total_price) AS revenue,
       SUM(l.base_price * l.quantity) AS base_revenue,
       CAST(COUNT(DISTINCT l.sale_id) AS BIGINT) AS orders,
       SUM(l.total_price) / COUNT(*) AS avg_revenue_per_order
FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id LEFT JOIN products p ON p.id = l.product_id
WHERE s.sale_status_desc = 'COMPLETED'
GROUP BY 1, 2, 3
