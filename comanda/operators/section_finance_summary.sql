-- Completed gross and net revenue, fees, mean ticket and order count.
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(COALESCE(SUM(total_amount), 0) - COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS net_revenue,
       CAST(COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS total_discounts,
       CAST(COALESCE(SUM(service_tax_fee), 0) AS DECIMAL(20,2)) AS service_fees,
       CAST(COALESCE(SUM(delivery_fee), 0) AS DECIMAL(20,2)) AS delivery_fees,
       COALESCE(AVG(CAST(total_amount AS DOUBLE)), 0) AS avg_ticket,
       CAST(COUNT(*) AS BIGINT) AS total_orders
FROM sale_orders WHERE sale_status_desc = 'COMPLETED'
