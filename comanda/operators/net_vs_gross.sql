-- Completed gross revenue, discounts, fees and net revenue.
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS total_discounts,
       CAST(COALESCE(SUM(service_tax_fee), 0) AS DECIMAL(20,2)) AS service_fees,
       CAST(COALESCE(SUM(delivery_fee), 0) AS DECIMAL(20,2)) AS delivery_fees,
       CAST(COALESCE(SUM(total_amount), 0) - COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS net_revenue,
       COALESCE(100.0 * CAST(SUM(total_discount) AS DOUBLE) / NULLIF(CAST(SUM(total_amount) AS DOUBLE), 0), 0) AS discount_pct
FROM sale_orders WHERE sale_status_desc = 'COMPLETED'
