-- Five completed orders with at least two lines, smallest ids.
WITH c AS (SELECT sale_id, COUNT(*) AS line_count FROM order_lines GROUP BY sale_id)
SELECT s.id AS sale_id, CAST(c.line_count AS BIGINT) AS line_count, s.created_at, s.total_amount
FROM sale_orders s JOIN c ON c.sale_id = s.id
WHERE s.sale_status_desc = 'COMPLETED' AND c.line_count >= 2
ORDER BY s.id
LIMIT 5
