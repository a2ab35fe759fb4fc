-- First page of products by quantity sold, with overall position.
WITH t AS (
  SELECT l.product_id, p.name AS product_name, SUM(l.quantity) AS total_quantity,
         SUM(l.total_price) AS total_revenue
  FROM order_lines l JOIN products p ON p.id = l.product_id
  WHERE l.sale_id IN (SELECT id FROM sale_orders)
  GROUP BY l.product_id, p.name),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, product_id) AS INTEGER) AS position FROM t)
SELECT product_id, product_name, total_quantity, total_revenue, position FROM r WHERE position <= 10
