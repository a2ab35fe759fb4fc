-- Revenue per hour of the shifted time.
SELECT CAST(hour(timezone('UTC', timezone('America/Sao_Paulo', created_at))) AS INTEGER) AS hour,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_orders
GROUP BY 1
