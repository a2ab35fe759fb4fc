-- Spending, rhythm and favorites of every customer with a completed order.
WITH e AS (SELECT CAST(MAX(created_at) AS DATE) AS as_of FROM sale_orders),
o AS (SELECT id, customer_id, CAST(created_at AS DATE) AS day, store_id, channel_id, total_amount
      FROM sale_orders WHERE sale_status_desc = 'COMPLETED' AND customer_id IS NOT NULL),
b AS (SELECT customer_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS orders, SUM(total_amount) AS revenue FROM o GROUP BY 1),
g AS (SELECT customer_id, MEDIAN(gap) AS gap FROM (
        SELECT customer_id, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
        FROM (SELECT DISTINCT customer_id, day FROM o)) GROUP BY 1),
s AS (SELECT customer_id, store_id FROM o GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, store_id) = 1),
c AS (SELECT customer_id, channel_id FROM o GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, channel_id) = 1),
p AS (SELECT customer_id, product_id FROM o JOIN order_lines l ON l.sale_id = o.id WHERE product_id IN (SELECT id FROM products)
      GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(DISTINCT o.id) DESC, product_id) = 1)
SELECT b.customer_id, first_day, last_day, orders, revenue, as_of - last_day AS days_since_last, CAST(gap AS DOUBLE) AS usual_gap_days,
       s.store_id AS favorite_store_id, c.channel_id AS favorite_channel_id, p.product_id AS favorite_product_id
FROM b CROSS JOIN e LEFT JOIN g USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN p USING (customer_id)
