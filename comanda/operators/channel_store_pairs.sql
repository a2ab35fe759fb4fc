-- Channel and store pairs that ever sold.
SELECT p.channel_id, p.store_id, c.name AS channel_name, st.name AS store_name,
       CAST(p.channel_id AS VARCHAR) || ':' || CAST(p.store_id AS VARCHAR) AS pair_key
FROM (SELECT DISTINCT channel_id, store_id FROM sale_orders) p
LEFT JOIN channels c ON c.id = p.channel_id LEFT JOIN stores st ON st.id = p.store_id
