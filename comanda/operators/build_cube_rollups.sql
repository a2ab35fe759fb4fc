-- The six daily cube pre-aggregations in long form.
WITH o AS (SELECT *, CAST(created_at AS DATE) AS day FROM sale_orders),
l AS (SELECT l.*, CAST(s.created_at AS DATE) AS day, s.store_id, s.channel_id
      FROM order_lines l JOIN sale_orders s ON s.id = l.sale_id WHERE s.sale_status_desc = 'COMPLETED'),
d AS (SELECT s.id, CAST(s.created_at AS DATE) AS day, s.store_id, s.channel_id, s.delivery_seconds,
             s.production_seconds, a.city, a.neighborhood
      FROM sale_orders s JOIN delivery_addresses a ON a.sale_id = s.id
      WHERE s.sale_status_desc = 'COMPLETED' AND s.delivery_seconds IS NOT NULL),
sales_day AS (
  SELECT day, CAST(NULL AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2,
         CAST(COUNT(*) AS DOUBLE) AS orders, CAST(SUM(total_amount) AS DOUBLE) AS total_amount,
         CAST(SUM(total_amount_items) AS DOUBLE) AS total_amount_items,
         CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS DOUBLE) AS completed_orders,
         CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS DOUBLE) AS cancelled_orders
  FROM o GROUP BY day),
sales_sc AS (
  SELECT day, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2,
         CAST(SUM(total_amount) AS DOUBLE) AS total_amount,
         CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS DOUBLE) AS completed_orders,
         CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS DOUBLE) AS cancelled_orders
  FROM o GROUP BY 1, 2, 3),
product_day AS (
  SELECT day, CAST(product_id AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2,
         SUM(quantity) AS quantity, SUM(total_price) AS revenue, SUM(base_price * quantity) AS base_revenue,
         CAST(COUNT(DISTINCT sale_id) AS DOUBLE) AS orders
  FROM l GROUP BY 1, 2),
product_sc AS (
  SELECT day, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2,
         SUM(quantity) AS quantity, SUM(total_price) AS revenue, CAST(COUNT(DISTINCT sale_id) AS DOUBLE) AS orders
  FROM l GROUP BY 1, 2, 3),
delivery_area AS (
  SELECT day, city AS dim1, neighborhood AS dim2, CAST(COUNT(DISTINCT id) AS DOUBLE) AS deliveries,
         AVG(CAST(delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes,
         AVG(CAST(production_seconds AS DOUBLE) / 60) AS avg_production_minutes
  FROM d GROUP BY 1, 2, 3),
delivery_sc AS (
  SELECT day, CAST(store_id AS VARCHAR) AS dim1, CAST(channel_id AS VARCHAR) AS dim2,
         CAST(COUNT(DISTINCT id) AS DOUBLE) AS deliveries,
         AVG(CAST(delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes
  FROM d GROUP BY 1, 2, 3)
SELECT 'sales_day' AS rollup, day, dim1, dim2, 'orders' AS measure, orders AS value FROM sales_day
UNION ALL SELECT 'sales_day', day, dim1, dim2, 'total_amount', total_amount FROM sales_day
UNION ALL SELECT 'sales_day', day, dim1, dim2, 'total_amount_items', total_amount_items FROM sales_day
UNION ALL SELECT 'sales_day', day, dim1, dim2, 'completed_orders', completed_orders FROM sales_day
UNION ALL SELECT 'sales_day', day, dim1, dim2, 'cancelled_orders', cancelled_orders FROM sales_day
UNION ALL SELECT 'sales_store_channel_day', day, dim1, dim2, 'total_amount', total_amount FROM sales_sc
UNION ALL SELECT 'sales_store_channel_day', day, dim1, dim2, 'completed_orders', completed_orders FROM sales_sc
UNION ALL SELECT 'sales_store_channel_day', day, dim1, dim2, 'cancelled_orders', cancelled_orders FROM sales_sc
UNION ALL SELECT 'product_day', day, dim1, dim2, 'quantity', quantity FROM product_day
UNION ALL SELECT 'product_day', day, dim1, dim2, 'revenue', revenue FROM product_day
UNION ALL SELECT 'product_day', day, dim1, dim2, 'base_revenue', base_revenue FROM product_day
UNION ALL SELECT 'product_day', day, dim1, dim2, 'orders', orders FROM product_day
UNION ALL SELECT 'product_store_channel_day', day, dim1, dim2, 'quantity', quantity FROM product_sc
UNION ALL SELECT 'product_store_channel_day', day, dim1, dim2, 'revenue', revenue FROM product_sc
UNION ALL SELECT 'product_store_channel_day', day, dim1, dim2, 'orders', orders FROM product_sc
UNION ALL SELECT 'delivery_area_day', day, dim1, dim2, 'deliveries', deliveries FROM delivery_area
UNION ALL SELECT 'delivery_area_day', day, dim1, dim2, 'avg_delivery_minutes', avg_delivery_minutes FROM delivery_area
UNION ALL SELECT 'delivery_area_day', day, dim1, dim2, 'avg_production_minutes', avg_production_minutes FROM delivery_area
UNION ALL SELECT 'delivery_store_channel_day', day, dim1, dim2, 'deliveries', deliveries FROM delivery_sc
UNION ALL SELECT 'delivery_store_channel_day', day, dim1, dim2, 'avg_delivery_minutes', avg_delivery_minutes FROM delivery_sc
