-- The three rollups over the orders with every change applied, one row per rollup row and measure.
WITH merged AS (
  SELECT o.id,
       o.store_id,
       o.sub_brand_id,
       o.customer_id,
       o.channel_id,
       o.cod_sale1,
       o.cod_sale2,
       o.created_at,
       o.customer_name,
       CASE WHEN w.change_id IS NOT NULL THEN w.sale_status_desc ELSE o.sale_status_desc END AS sale_status_desc,
       o.total_amount_items,
       CASE WHEN w.change_id IS NOT NULL THEN w.total_discount ELSE o.total_discount END AS total_discount,
       o.total_increase,
       o.delivery_fee,
       o.service_tax_fee,
       CASE WHEN w.change_id IS NOT NULL THEN w.total_amount ELSE o.total_amount END AS total_amount,
       o.value_paid,
       CASE WHEN w.change_id IS NOT NULL THEN w.production_seconds ELSE o.production_seconds END AS production_seconds,
       CASE WHEN w.change_id IS NOT NULL THEN w.delivery_seconds ELSE o.delivery_seconds END AS delivery_seconds,
       o.people_quantity,
       o.discount_reason,
       o.increase_reason,
       o.origin,
       w.change_id AS last_change_id
  FROM sale_orders o
  LEFT JOIN (SELECT * FROM (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) AS rn
                            FROM (SELECT DISTINCT * FROM order_changes) c) WHERE rn = 1) w
    ON w.sale_id = o.id),
sales_hour AS (
SELECT date_trunc('hour', created_at) AS bucket_hour, store_id, channel_id,
       CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(total_amount_items) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS amount_items,
       CAST(COALESCE(SUM(total_discount) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS discounts,
       CAST(COALESCE(SUM(service_tax_fee) FILTER (WHERE sale_status_desc = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS service_tax_fee
FROM merged GROUP BY 1, 2, 3),
product_day AS (
SELECT CAST(s.created_at AS DATE) AS bucket_day, l.product_id, p.name AS product_name,
       SUM(l.quantity) AS qty, CAST(SUM(l.total_price) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT l.sale_id) AS BIGINT) AS orders
FROM order_lines l JOIN merged s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
WHERE s.sale_status_desc = 'COMPLETED'
GROUP BY 1, 2, 3),
delivery_day AS (
SELECT CAST(s.created_at AS DATE) AS bucket_day, a.city, a.neighborhood,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_delivery_minutes
FROM merged s JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.sale_status_desc = 'COMPLETED' AND s.delivery_seconds IS NOT NULL
GROUP BY 1, 2, 3)
SELECT 'sales_hour' AS rollup, CAST(bucket_hour AS TIMESTAMP) AS bucket, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2, 'orders' AS measure, CAST(orders AS DOUBLE) AS value FROM sales_hour
UNION ALL SELECT 'sales_hour' AS rollup, CAST(bucket_hour AS TIMESTAMP) AS bucket, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2, 'revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM sales_hour
UNION ALL SELECT 'sales_hour' AS rollup, CAST(bucket_hour AS TIMESTAMP) AS bucket, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2, 'amount_items' AS measure, CAST(amount_items AS DOUBLE) AS value FROM sales_hour
UNION ALL SELECT 'sales_hour' AS rollup, CAST(bucket_hour AS TIMESTAMP) AS bucket, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2, 'discounts' AS measure, CAST(discounts AS DOUBLE) AS value FROM sales_hour
UNION ALL SELECT 'sales_hour' AS rollup, CAST(bucket_hour AS TIMESTAMP) AS bucket, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2, 'service_tax_fee' AS measure, CAST(service_tax_fee AS DOUBLE) AS value FROM sales_hour
UNION ALL SELECT 'product_day' AS rollup, CAST(bucket_day AS TIMESTAMP) AS bucket, CAST(product_id AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2, 'qty' AS measure, CAST(qty AS DOUBLE) AS value FROM product_day
UNION ALL SELECT 'product_day' AS rollup, CAST(bucket_day AS TIMESTAMP) AS bucket, CAST(product_id AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2, 'revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM product_day
UNION ALL SELECT 'product_day' AS rollup, CAST(bucket_day AS TIMESTAMP) AS bucket, CAST(product_id AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2, 'orders' AS measure, CAST(orders AS DOUBLE) AS value FROM product_day
UNION ALL SELECT 'delivery_day' AS rollup, CAST(bucket_day AS TIMESTAMP) AS bucket, city AS dim1, neighborhood AS dim2, 'deliveries' AS measure, CAST(deliveries AS DOUBLE) AS value FROM delivery_day
UNION ALL SELECT 'delivery_day' AS rollup, CAST(bucket_day AS TIMESTAMP) AS bucket, city AS dim1, neighborhood AS dim2, 'avg_delivery_minutes' AS measure, CAST(avg_delivery_minutes AS DOUBLE) AS value FROM delivery_day
UNION ALL SELECT 'delivery_day' AS rollup, CAST(bucket_day AS TIMESTAMP) AS bucket, city AS dim1, neighborhood AS dim2, 'p90_delivery_minutes' AS measure, CAST(p90_delivery_minutes AS DOUBLE) AS value FROM delivery_day
