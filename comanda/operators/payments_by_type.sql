-- Completed payment value per type, share of all completed payment value.
WITH p AS (SELECT p.payment_type_id, p.value
           FROM payments p JOIN sale_orders s ON s.id = p.sale_id WHERE s.sale_status_desc = 'COMPLETED'),
t AS (SELECT SUM(value) AS total FROM p)
SELECT pt.description AS payment_type, CAST(SUM(p.value) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       100.0 * CAST(SUM(p.value) AS DOUBLE) / (SELECT CAST(total AS DOUBLE) FROM t) AS pct
FROM p JOIN payment_types pt ON pt.id = p.payment_type_id
GROUP BY 1
