-- Daily cancelled and total orders.
SELECT CAST(created_at AS DATE) AS cancel_date,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(COUNT(*) AS BIGINT) AS total
FROM sale_orders GROUP BY 1
