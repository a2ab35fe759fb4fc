-- Every part of every order's document: header, lines, add-ons, payments and the first address.
WITH o AS (SELECT s.id AS sale_id, st.name AS store_name, c.name AS channel_name, s.customer_name, s.created_at, s.sale_status_desc,
                  CASE WHEN s.production_seconds <> 0 AND s.delivery_seconds <> 0 THEN s.production_seconds + s.delivery_seconds END AS total_seconds,
                  s.total_amount
           FROM sale_orders s JOIN stores st ON st.id = s.store_id JOIN channels c ON c.id = s.channel_id),
l AS (SELECT l.*, p.name AS label FROM order_lines l JOIN products p ON p.id = l.product_id),
parts AS (
SELECT sale_id, 'order' AS part, sale_id AS part_id, CAST(NULL AS BIGINT) AS parent_id, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS detail,
       CAST(NULL AS DOUBLE) AS quantity, CAST(total_amount AS DOUBLE) AS amount, CAST(NULL AS VARCHAR) AS mark FROM o
UNION ALL SELECT sale_id, 'line', id, NULL, label, observations, quantity, total_price, NULL FROM l
UNION ALL SELECT l.sale_id, 'addon', a.id, COALESCE(a.parent_addon_id, a.line_id), i.name, NULL, a.quantity, a.additional_price,
                 CASE WHEN a.additional_price > 0 THEN 'added' WHEN a.additional_price < 0 THEN 'removed' ELSE 'free' END
          FROM line_addons a JOIN l ON l.id = a.line_id JOIN addon_items i ON i.id = a.item_id
UNION ALL SELECT p.sale_id, 'payment', p.id, NULL, t.description, p.description, NULL, CAST(p.value AS DOUBLE), NULL
          FROM payments p JOIN payment_types t ON t.id = p.payment_type_id
UNION ALL SELECT sale_id, 'address', id, NULL, city, street, NULL, NULL, NULL
          FROM delivery_addresses WHERE id IN (SELECT MIN(id) FROM delivery_addresses GROUP BY sale_id))
SELECT sale_id, part, part_id, parent_id, label, detail, quantity, amount, mark, store_name, channel_name, customer_name, created_at,
       sale_status_desc, total_seconds
FROM parts JOIN o USING (sale_id)
