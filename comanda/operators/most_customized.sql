-- Products with the most top-level add-ons, per customized order.
WITH a AS (SELECT line_id, COUNT(*) AS n FROM line_addons WHERE parent_addon_id IS NULL GROUP BY line_id),
l AS (SELECT ol.id, ol.sale_id, ol.product_id FROM order_lines ol
      WHERE ol.sale_id IN (SELECT id FROM sale_orders) AND ol.product_id IN (SELECT id FROM products))
SELECT l.product_id, p.name AS product_name,
       CAST(SUM(a.n) AS BIGINT) AS total_customizations,
       CAST(COUNT(DISTINCT l.sale_id) AS BIGINT) AS orders,
       CAST(SUM(a.n) AS DOUBLE) / COUNT(DISTINCT l.sale_id) AS avg_customizations_per_order
FROM l JOIN a ON a.line_id = l.id JOIN products p ON p.id = l.product_id
GROUP BY l.product_id, p.name
ORDER BY total_customizations DESC, l.product_id
LIMIT 10
