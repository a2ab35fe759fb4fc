-- Add-on names most often added on completed orders.
SELECT i.name AS item_name, CAST(COUNT(*) AS BIGINT) AS times_added,
       SUM(a.price) AS total_price, AVG(a.price) AS avg_price
FROM line_addons a
JOIN order_lines l ON l.id = a.line_id
JOIN sale_orders s ON s.id = l.sale_id
JOIN addon_items i ON i.id = a.item_id
WHERE a.parent_addon_id IS NULL AND s.sale_status_desc = 'COMPLETED'
GROUP BY i.name
ORDER BY times_added DESC, item_name
LIMIT 5
