-- Completed sales per unshifted day.
SELECT CAST(created_at AS DATE) AS bucket_day,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(total_amount_items) AS DECIMAL(20,2)) AS items_value,
       CAST(COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS discounts,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM sale_orders
WHERE sale_status_desc = 'COMPLETED'
GROUP BY 1
