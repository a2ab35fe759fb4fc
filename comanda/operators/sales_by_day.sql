-- Revenue per day of created_at read as Sao Paulo time and shown in UTC.
SELECT CAST(timezone('UTC', timezone('America/Sao_Paulo', created_at)) AS DATE) AS bucket_day,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM sale_orders
GROUP BY 1
