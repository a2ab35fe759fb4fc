-- rollup delivery day over the orders with every change applied.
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
    ON w.sale_id = o.id)
SELECT * FROM (
SELECT CAST(s.created_at AS DATE) AS bucket_day, a.city, a.neighborhood,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       AVG(CAST(s.delivery_seconds AS DOUBLE) / 60) AS avg_delivery_minutes,
       quantile_cont(CAST(s.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90_delivery_minutes
FROM merged s JOIN delivery_addresses a ON a.sale_id = s.id
WHERE s.sale_status_desc = 'COMPLETED' AND s.delivery_seconds IS NOT NULL
GROUP BY 1, 2, 3
)
