-- Ten products with the most distinct top-level add-on rows.
SELECT l.product_id, p.name AS product_name, CAST(COUNT(DISTINCT a.id) AS BIGINT) AS customization_count
FROM line_addons a
JOIN order_lines l ON l.id = a.line_id
JOIN products p ON p.id = l.product_id
WHERE a.parent_addon_id IS NULL AND l.sale_id IN (SELECT id FROM sale_orders)
GROUP BY l.product_id, p.name
ORDER BY customization_count DESC, l.product_id
LIMIT 10
