-- Product pairs on the same order counted as line pairs (brute-force self-join).
WITH l AS (SELECT ol.id, ol.sale_id, ol.product_id FROM order_lines ol
           WHERE ol.sale_id IN (SELECT id FROM sale_orders) AND ol.product_id IN (SELECT id FROM products)),
p AS (SELECT a.product_id AS product1_id, b.product_id AS product2_id, COUNT(*) AS times_together
      FROM l a JOIN l b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
      GROUP BY 1, 2)
SELECT p.product1_id, p1.name AS product1_name, p.product2_id, p2.name AS product2_name,
       CAST(p.times_together AS BIGINT) AS times_together
FROM p JOIN products p1 ON p1.id = p.product1_id JOIN products p2 ON p2.id = p.product2_id
ORDER BY times_together DESC, p.product1_id, p.product2_id
LIMIT 20
