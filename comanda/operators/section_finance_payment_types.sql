-- Per typed payment description: completed orders, total and mean value.
SELECT pt.description AS payment_type, CAST(COUNT(DISTINCT p.sale_id) AS BIGINT) AS order_count,
       CAST(SUM(p.value) AS DECIMAL(20,2)) AS revenue, AVG(CAST(p.value AS DOUBLE)) AS avg_value
FROM payments p JOIN sale_orders s ON s.id = p.sale_id JOIN payment_types pt ON pt.id = p.payment_type_id
WHERE s.sale_status_desc = 'COMPLETED'
GROUP BY 1
