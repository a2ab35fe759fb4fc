-- Product page headline from low sellers and top add-ons.
WITH low AS (
  SELECT l.product_id, SUM(l.total_price) AS total_revenue
  FROM order_lines l JOIN products p ON p.id = l.product_id
  WHERE l.sale_id IN (SELECT id FROM sale_orders)
  GROUP BY l.product_id ORDER BY total_revenue, l.product_id LIMIT 10),
addons AS (
  SELECT a.item_id, SUM(a.amount) AS revenue
  FROM line_addons a JOIN order_lines l ON l.id = a.line_id JOIN addon_items i ON i.id = a.item_id
  WHERE a.parent_addon_id IS NULL AND l.sale_id IN (SELECT id FROM sale_orders)
  GROUP BY a.item_id ORDER BY revenue DESC NULLS LAST, a.item_id LIMIT 10)
SELECT (SELECT COALESCE(SUM(total_revenue), 0.0) FROM low) AS low_sellers_revenue,
       (SELECT COALESCE(SUM(revenue), 0.0) FROM addons) AS top_addons_revenue,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM low) AS low_sellers_count
