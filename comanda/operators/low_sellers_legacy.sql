-- Ten products of completed orders with the least quantity.
SELECT l.product_id, p.name AS product_name, SUM(l.quantity) AS total_quantity,
       CAST(COUNT(DISTINCT l.sale_id) AS BIGINT) AS total_sales, SUM(l.total_price) AS total_revenue,
       SUM(l.quantity) / COUNT(DISTINCT l.sale_id) AS avg_quantity_per_sale,
       SUM(l.total_price) / COUNT(DISTINCT l.sale_id) AS avg_revenue_per_sale
FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
WHERE s.sale_status_desc = 'COMPLETED'
GROUP BY l.product_id, p.name
ORDER BY total_quantity ASC, l.product_id
LIMIT 10
