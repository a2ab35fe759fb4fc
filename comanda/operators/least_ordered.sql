-- Products with the fewest order lines, whatever their order.
SELECT l.product_id, p.name AS product_name, CAST(COUNT(*) AS BIGINT) AS line_count,
       SUM(l.quantity) AS total_quantity
FROM order_lines l JOIN products p ON p.id = l.product_id
GROUP BY l.product_id, p.name
ORDER BY line_count, l.product_id
LIMIT 5
