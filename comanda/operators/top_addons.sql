-- Add-on items with the highest summed amount.
SELECT a.item_id, i.name AS item_name, SUM(a.quantity) AS qty, SUM(a.amount) AS revenue,
       CAST(COUNT(DISTINCT a.line_id) AS BIGINT) AS uses
FROM line_addons a
JOIN order_lines l ON l.id = a.line_id
JOIN addon_items i ON i.id = a.item_id
WHERE a.parent_addon_id IS NULL AND l.sale_id IN (SELECT id FROM sale_orders)
GROUP BY a.item_id, i.name
ORDER BY revenue DESC NULLS LAST, a.item_id
LIMIT 10
