-- Daily revenue of every listed store, zero where it did not sell.
WITH days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM sale_orders),
r AS (SELECT CAST(created_at AS DATE) AS day, store_id, SUM(total_amount) AS revenue FROM sale_orders GROUP BY 1, 2)
SELECT d.day, st.id AS store_id, strftime(d.day, '%d/%m') AS day_label,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM days d CROSS JOIN stores st LEFT JOIN r ON r.day = d.day AND r.store_id = st.id
