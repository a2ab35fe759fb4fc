-- Rows read, valid and quarantined per landed table.
SELECT 'stores' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL) AS BIGINT) AS rows_valid, CAST(COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND name IS NOT NULL)) AS BIGINT) AS rows_quarantined FROM stores
UNION ALL SELECT 'channels', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND name IS NOT NULL)) FROM channels
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND name IS NOT NULL)) FROM products
UNION ALL SELECT 'addon_items', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND name IS NOT NULL)) FROM addon_items
UNION ALL SELECT 'payment_types', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND description IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND description IS NOT NULL)) FROM payment_types
UNION ALL SELECT 'sale_orders', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND store_id IS NOT NULL AND channel_id IS NOT NULL AND created_at IS NOT NULL AND sale_status_desc IS NOT NULL AND total_amount_items IS NOT NULL AND total_amount IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND store_id IS NOT NULL AND channel_id IS NOT NULL AND created_at IS NOT NULL AND sale_status_desc IS NOT NULL AND total_amount_items IS NOT NULL AND total_amount IS NOT NULL)) FROM sale_orders
UNION ALL SELECT 'order_lines', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND sale_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND base_price IS NOT NULL AND total_price IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND sale_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND base_price IS NOT NULL AND total_price IS NOT NULL)) FROM order_lines
UNION ALL SELECT 'line_addons', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND line_id IS NOT NULL AND item_id IS NOT NULL AND quantity IS NOT NULL AND additional_price IS NOT NULL AND price IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND line_id IS NOT NULL AND item_id IS NOT NULL AND quantity IS NOT NULL AND additional_price IS NOT NULL AND price IS NOT NULL)) FROM line_addons
UNION ALL SELECT 'payments', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND sale_id IS NOT NULL AND value IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND sale_id IS NOT NULL AND value IS NOT NULL)) FROM payments
UNION ALL SELECT 'delivery_addresses', COUNT(*), COUNT(*) FILTER (WHERE id IS NOT NULL AND sale_id IS NOT NULL), COUNT(*) FILTER (WHERE NOT (id IS NOT NULL AND sale_id IS NOT NULL)) FROM delivery_addresses
UNION ALL SELECT 'order_changes', COUNT(*), COUNT(*) FILTER (WHERE change_id IS NOT NULL AND sale_id IS NOT NULL AND changed_at IS NOT NULL AND ingested_at IS NOT NULL AND sale_status_desc IS NOT NULL AND total_amount IS NOT NULL), COUNT(*) FILTER (WHERE NOT (change_id IS NOT NULL AND sale_id IS NOT NULL AND changed_at IS NOT NULL AND ingested_at IS NOT NULL AND sale_status_desc IS NOT NULL AND total_amount IS NOT NULL)) FROM order_changes
UNION ALL SELECT 'model_replies', COUNT(*), COUNT(*) FILTER (WHERE reply_id IS NOT NULL AND kind IS NOT NULL AND created_at IS NOT NULL), COUNT(*) FILTER (WHERE NOT (reply_id IS NOT NULL AND kind IS NOT NULL AND created_at IS NOT NULL)) FROM model_replies
