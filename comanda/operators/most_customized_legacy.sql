-- Legacy customization: completed orders, add-ons per line of the product.
WITH a AS (SELECT line_id, COUNT(*) AS n FROM line_addons WHERE parent_addon_id IS NULL GROUP BY line_id),
l AS (SELECT ol.id, ol.product_id FROM order_lines ol JOIN sale_orders s ON s.id = ol.sale_id
      WHERE s.sale_status_desc = 'COMPLETED' AND ol.product_id IN (SELECT id FROM products)),
t AS (SELECT l.product_id, CAST(COALESCE(SUM(a.n), 0) AS BIGINT) AS total_customizations,
             CAST(COUNT(*) AS BIGINT) AS total_lines
      FROM l LEFT JOIN a ON a.line_id = l.id GROUP BY l.product_id)
SELECT t.product_id, p.name AS product_name, total_customizations, total_lines,
       CAST(total_customizations AS DOUBLE) / total_lines AS avg_customizations_per_line
FROM t JOIN products p ON p.id = t.product_id
WHERE total_customizations > 0
ORDER BY total_customizations DESC, t.product_id
LIMIT 10
