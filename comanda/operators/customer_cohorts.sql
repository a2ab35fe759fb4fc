-- Returning customers by the month of their first completed order.
WITH o AS (SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS m, total_amount
           FROM sale_orders WHERE sale_status_desc = 'COMPLETED' AND customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(m) AS c FROM o GROUP BY 1),
n AS (SELECT c, COUNT(*) AS customers FROM f GROUP BY 1)
SELECT f.c AS cohort_month, CAST(date_diff('month', f.c, o.m) AS INTEGER) AS months_since, CAST(ANY_VALUE(n.customers) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS active_customers, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue, 100.0 * COUNT(DISTINCT o.customer_id) / ANY_VALUE(n.customers) AS retention_pct
FROM o JOIN f USING (customer_id) JOIN n ON n.c = f.c GROUP BY 1, 2
