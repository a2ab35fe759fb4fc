-- Five products whose monthly completed quantity varies by at least 80%.
WITH a AS (
  SELECT l.product_id, p.name AS product_name, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
         SUM(l.quantity) AS qty
  FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
  WHERE s.sale_status_desc = 'COMPLETED'
  GROUP BY 1, 2, 3 HAVING SUM(l.quantity) >= 100
  ORDER BY qty DESC, l.product_id, month LIMIT 500),
v AS (SELECT product_id, product_name, MIN(qty) AS min_qty, MAX(qty) AS max_qty, CAST(COUNT(*) AS INTEGER) AS months
      FROM a GROUP BY 1, 2)
SELECT product_id, product_name, 100.0 * (max_qty - min_qty) / min_qty AS variation_pct, min_qty, max_qty, months
FROM v WHERE months >= 3 AND min_qty > 0 AND 100.0 * (max_qty - min_qty) / min_qty >= 80
ORDER BY variation_pct DESC, product_id
LIMIT 5
