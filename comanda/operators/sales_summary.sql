-- Headline sales over all orders; zeros when empty.
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders,
       COALESCE(CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS avg_ticket,
       COALESCE(100.0 * CAST(SUM(total_discount) AS DOUBLE) / NULLIF(CAST(SUM(total_amount) AS DOUBLE), 0), 0) AS discount_pct
FROM sale_orders
