-- Row counts of the three rebuilt rollups.
SELECT 'sales_hour' AS rollup, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT date_trunc('hour', created_at), store_id, channel_id FROM sale_orders)
UNION ALL
SELECT 'product_day', CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT CAST(s.created_at AS DATE), l.product_id
      FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
      WHERE s.sale_status_desc = 'COMPLETED')
UNION ALL
SELECT 'delivery_day', CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT CAST(s.created_at AS DATE), a.city, a.neighborhood
      FROM sale_orders s JOIN delivery_addresses a ON a.sale_id = s.id
      WHERE s.sale_status_desc = 'COMPLETED' AND s.delivery_seconds IS NOT NULL)
