-- Completed sales per weekday of the shifted date, 0 = Sunday.
WITH s AS (
  SELECT CAST(dayofweek(CAST(timezone('UTC', timezone('America/Sao_Paulo', created_at)) AS DATE)) AS INTEGER) AS weekday,
         total_amount
  FROM sale_orders WHERE sale_status_desc = 'COMPLETED')
SELECT weekday,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][weekday + 1] AS weekday_name,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM s GROUP BY weekday
