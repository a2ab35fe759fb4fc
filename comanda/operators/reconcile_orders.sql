-- Orders with their latest change, checked against their lines, charges and payments.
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
l AS (SELECT sale_id, SUM(ROUND(CAST(total_price AS DECIMAL(28,10)), 2)) AS v FROM order_lines GROUP BY 1),
p AS (SELECT sale_id, SUM(value) AS v FROM payments GROUP BY 1),
o AS (SELECT m.*, COALESCE(l.v, 0) AS lines, COALESCE(p.v, 0) AS paid FROM merged m LEFT JOIN l ON l.sale_id = m.id LEFT JOIN p ON p.sale_id = m.id),
c AS (SELECT id AS sale_id, 'items' AS "check", store_id, lines AS expected, COALESCE(total_amount_items, 0) AS actual FROM o
UNION ALL SELECT id, 'total', store_id, COALESCE(total_amount_items, 0) - COALESCE(total_discount, 0) + COALESCE(total_increase, 0)
                 + COALESCE(delivery_fee, 0) + COALESCE(service_tax_fee, 0), COALESCE(total_amount, 0) FROM o
UNION ALL SELECT id, 'payment', store_id, CASE WHEN sale_status_desc = 'COMPLETED' THEN COALESCE(total_amount, 0) ELSE 0 END, paid FROM o)
SELECT sale_id, "check", store_id, CAST(expected AS DECIMAL(20,2)) AS expected, CAST(actual AS DECIMAL(20,2)) AS actual,
       CAST(actual - expected AS DECIMAL(20,2)) AS difference
FROM c WHERE expected <> actual
