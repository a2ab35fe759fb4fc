-- Hourly sales per store and channel, all statuses.
SELECT date_trunc('hour', created_at) AS bucket_hour, store_id, channel_id,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(total_amount_items) AS DECIMAL(20,2)) AS amount_items,
       CAST(COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS discounts,
       CAST(COALESCE(SUM(service_tax_fee), 0) AS DECIMAL(20,2)) AS service_tax_fee,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM sale_orders
GROUP BY 1, 2, 3
