-- Ten sold products with the lowest line revenue, all statuses, orphans left out.
WITH l AS (
  SELECT ol.* FROM order_lines ol
  WHERE ol.sale_id IN (SELECT id FROM sale_orders) AND ol.product_id IN (SELECT id FROM products))
SELECT l.product_id, p.name AS product_name,
       SUM(l.quantity) AS total_quantity,
       CAST(COUNT(DISTINCT l.sale_id) AS BIGINT) AS total_sales,
       SUM(l.total_price) AS total_revenue,
       SUM(l.quantity) / COUNT(DISTINCT l.sale_id) AS avg_quantity_per_sale,
       SUM(l.total_price) / COUNT(DISTINCT l.sale_id) AS avg_revenue_per_sale
FROM l JOIN products p ON p.id = l.product_id
GROUP BY l.product_id, p.name
ORDER BY total_revenue ASC, l.product_id
LIMIT 10
