-- Totals of daily completed sales; ticket as the mean of daily tickets.
WITH d AS (SELECT CAST(created_at AS DATE) AS day, SUM(total_amount) AS revenue, COUNT(*) AS orders,
                  SUM(total_amount_items) AS items_value, COALESCE(SUM(total_discount), 0) AS discounts,
                  CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
           FROM sale_orders WHERE sale_status_desc = 'COMPLETED' GROUP BY 1)
SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(items_value), 0) AS DECIMAL(20,2)) AS items_value,
       CAST(COALESCE(SUM(discounts), 0) AS DECIMAL(20,2)) AS discounts,
       COALESCE(AVG(avg_ticket), 0) AS avg_ticket,
       CAST(COUNT(*) AS BIGINT) AS days
FROM d
