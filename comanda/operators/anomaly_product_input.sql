-- Completed product-months of at least 100 units, the 500 largest.
SELECT l.product_id, p.name AS product_name, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
       SUM(l.total_price) AS revenue, SUM(l.quantity) AS qty
FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
WHERE s.sale_status_desc = 'COMPLETED'
GROUP BY 1, 2, 3
HAVING SUM(l.quantity) >= 100
ORDER BY qty DESC, l.product_id, month
LIMIT 500
