-- Hourly completed orders and sums per store and channel; other-status buckets as zeros.
SELECT date_trunc('hour', created_at) AS bucket_hour, store_id, channel_id,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(total_amount_items) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS amount_items,
       CAST(COALESCE(SUM(total_discount) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS discounts,
       CAST(COALESCE(SUM(service_tax_fee) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS service_tax_fee
FROM sale_orders GROUP BY 1, 2, 3
