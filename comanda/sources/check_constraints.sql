-- Violations per table and rule: keys, required columns, foreign keys, channel type.
SELECT 'stores' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM stores WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM stores WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'stores', 'not_null:name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM stores
UNION ALL
SELECT 'channels' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM channels WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM channels WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'channels', 'not_null:name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM channels
UNION ALL
SELECT 'channels', 'channel_type', CAST(COUNT(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('P', 'D')) AS BIGINT) FROM channels
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM products WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'products', 'not_null:name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'addon_items' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM addon_items WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM addon_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'addon_items', 'not_null:name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM addon_items
UNION ALL
SELECT 'payment_types' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM payment_types WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM payment_types WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'payment_types', 'not_null:description', CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM payment_types
UNION ALL
SELECT 'sale_orders' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM sale_orders WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sale_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'sale_orders', 'not_null:store_id', CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'not_null:channel_id', CAST(COUNT(*) FILTER (WHERE channel_id IS NULL) AS BIGINT) FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'not_null:created_at', CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'not_null:sale_status_desc', CAST(COUNT(*) FILTER (WHERE sale_status_desc IS NULL) AS BIGINT) FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'not_null:total_amount_items', CAST(COUNT(*) FILTER (WHERE total_amount_items IS NULL) AS BIGINT) FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'not_null:total_amount', CAST(COUNT(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) FROM sale_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM order_lines WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM order_lines WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'order_lines', 'not_null:sale_id', CAST(COUNT(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'order_lines', 'not_null:product_id', CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'order_lines', 'not_null:quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'order_lines', 'not_null:base_price', CAST(COUNT(*) FILTER (WHERE base_price IS NULL) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'order_lines', 'not_null:total_price', CAST(COUNT(*) FILTER (WHERE total_price IS NULL) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'line_addons' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM line_addons WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM line_addons WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'line_addons', 'not_null:line_id', CAST(COUNT(*) FILTER (WHERE line_id IS NULL) AS BIGINT) FROM line_addons
UNION ALL
SELECT 'line_addons', 'not_null:item_id', CAST(COUNT(*) FILTER (WHERE item_id IS NULL) AS BIGINT) FROM line_addons
UNION ALL
SELECT 'line_addons', 'not_null:quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM line_addons
UNION ALL
SELECT 'line_addons', 'not_null:additional_price', CAST(COUNT(*) FILTER (WHERE additional_price IS NULL) AS BIGINT) FROM line_addons
UNION ALL
SELECT 'line_addons', 'not_null:price', CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) FROM line_addons
UNION ALL
SELECT 'payments' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM payments WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'payments', 'not_null:sale_id', CAST(COUNT(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) FROM payments
UNION ALL
SELECT 'payments', 'not_null:value', CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) FROM payments
UNION ALL
SELECT 'delivery_addresses' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM delivery_addresses WHERE id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM delivery_addresses WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'delivery_addresses', 'not_null:sale_id', CAST(COUNT(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) FROM delivery_addresses
UNION ALL
SELECT 'order_changes' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM order_changes WHERE change_id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM order_changes WHERE change_id IS NOT NULL GROUP BY change_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'order_changes', 'not_null:sale_id', CAST(COUNT(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) FROM order_changes
UNION ALL
SELECT 'order_changes', 'not_null:changed_at', CAST(COUNT(*) FILTER (WHERE changed_at IS NULL) AS BIGINT) FROM order_changes
UNION ALL
SELECT 'order_changes', 'not_null:ingested_at', CAST(COUNT(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) FROM order_changes
UNION ALL
SELECT 'order_changes', 'not_null:sale_status_desc', CAST(COUNT(*) FILTER (WHERE sale_status_desc IS NULL) AS BIGINT) FROM order_changes
UNION ALL
SELECT 'order_changes', 'not_null:total_amount', CAST(COUNT(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) FROM order_changes
UNION ALL
SELECT 'model_replies' AS table_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM model_replies WHERE reply_id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM model_replies WHERE reply_id IS NOT NULL GROUP BY reply_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'model_replies', 'not_null:kind', CAST(COUNT(*) FILTER (WHERE kind IS NULL) AS BIGINT) FROM model_replies
UNION ALL
SELECT 'model_replies', 'not_null:created_at', CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) FROM model_replies
UNION ALL
SELECT 'sale_orders', 'foreign_key:store_id', CAST(COUNT(*) AS BIGINT) FROM sale_orders c WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
UNION ALL
SELECT 'sale_orders', 'foreign_key:channel_id', CAST(COUNT(*) AS BIGINT) FROM sale_orders c WHERE c.channel_id IS NOT NULL AND c.channel_id NOT IN (SELECT id FROM channels WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'foreign_key:sale_id', CAST(COUNT(*) AS BIGINT) FROM order_lines c WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'foreign_key:product_id', CAST(COUNT(*) AS BIGINT) FROM order_lines c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL
SELECT 'line_addons', 'foreign_key:line_id', CAST(COUNT(*) AS BIGINT) FROM line_addons c WHERE c.line_id IS NOT NULL AND c.line_id NOT IN (SELECT id FROM order_lines WHERE id IS NOT NULL)
UNION ALL
SELECT 'line_addons', 'foreign_key:item_id', CAST(COUNT(*) AS BIGINT) FROM line_addons c WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT id FROM addon_items WHERE id IS NOT NULL)
UNION ALL
SELECT 'line_addons', 'foreign_key:parent_addon_id', CAST(COUNT(*) AS BIGINT) FROM line_addons c WHERE c.parent_addon_id IS NOT NULL AND c.parent_addon_id NOT IN (SELECT id FROM line_addons WHERE id IS NOT NULL)
UNION ALL
SELECT 'payments', 'foreign_key:sale_id', CAST(COUNT(*) AS BIGINT) FROM payments c WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'payments', 'foreign_key:payment_type_id', CAST(COUNT(*) AS BIGINT) FROM payments c WHERE c.payment_type_id IS NOT NULL AND c.payment_type_id NOT IN (SELECT id FROM payment_types WHERE id IS NOT NULL)
UNION ALL
SELECT 'delivery_addresses', 'foreign_key:sale_id', CAST(COUNT(*) AS BIGINT) FROM delivery_addresses c WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_changes', 'foreign_key:sale_id', CAST(COUNT(*) AS BIGINT) FROM order_changes c WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'model_replies', 'foreign_key:store_id', CAST(COUNT(*) AS BIGINT) FROM model_replies c WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
