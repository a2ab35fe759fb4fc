-- Five products with the highest line revenue on completed orders.
SELECT l.product_id, p.name AS product_name, SUM(l.total_price) AS revenue,
       SUM(l.quantity) AS qty, CAST(COUNT(DISTINCT l.sale_id) AS BIGINT) AS orders
FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
WHERE s.sale_status_desc = 'COMPLETED'
GROUP BY l.product_id, p.name
ORDER BY revenue DESC, l.product_id
LIMIT 5
