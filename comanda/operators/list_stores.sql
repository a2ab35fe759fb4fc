-- Stores in name order (byte order, ties by id).
SELECT id, name, city, state, is_active,
       CAST(ROW_NUMBER() OVER (ORDER BY name COLLATE "C", id) AS INTEGER) AS position
FROM stores
