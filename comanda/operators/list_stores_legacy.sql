-- Stores in id order.
SELECT id, name, city, state, is_active, CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position
FROM stores
