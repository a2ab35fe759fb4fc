-- Monthly revenue and orders per known store.
SELECT s.store_id, st.name AS store_name, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
       CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders s JOIN stores st ON st.id = s.store_id
GROUP BY 1, 2, 3
