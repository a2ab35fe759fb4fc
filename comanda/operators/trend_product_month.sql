-- Monthly quantity and order-total revenue per product.
SELECT l.product_id, p.name AS product_name, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
       CAST(round_even(SUM(l.quantity), 0) AS BIGINT) AS quantity_sold,
       CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue
FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
GROUP BY 1, 2, 3
