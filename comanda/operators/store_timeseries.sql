-- Daily completed revenue and orders per store.
SELECT store_id, CAST(created_at AS DATE) AS bucket_day,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders WHERE sale_status_desc = 'COMPLETED'
GROUP BY 1, 2
