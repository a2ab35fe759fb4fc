-- Twenty products with most units sold (rounded half to even).
SELECT l.product_id, p.name AS product_name,
       CAST(round_even(SUM(l.quantity), 0) AS BIGINT) AS total_sold, SUM(l.total_price) AS revenue
FROM order_lines l JOIN products p ON p.id = l.product_id
WHERE l.sale_id IN (SELECT id FROM sale_orders)
GROUP BY l.product_id, p.name
ORDER BY total_sold DESC, SUM(l.quantity) DESC, l.product_id
LIMIT 20
