-- Revenue, orders, ticket and cancellations of every known store.
SELECT s.store_id, st.name AS store_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(s.total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket,
       CAST(COUNT(*) FILTER (WHERE s.sale_status_desc = 'CANCELLED') AS BIGINT) AS cancelled
FROM sale_orders s JOIN stores st ON st.id = s.store_id
GROUP BY s.store_id, st.name
