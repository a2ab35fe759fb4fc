-- Channels in id order.
SELECT id, name, description, type FROM channels
