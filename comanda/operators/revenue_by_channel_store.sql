-- Revenue per channel and store pair with a readable label.
WITH r AS (SELECT channel_id, store_id, SUM(total_amount) AS revenue FROM sale_orders GROUP BY 1, 2)
SELECT CAST(r.channel_id AS VARCHAR) || ':' || CAST(r.store_id AS VARCHAR) AS pair_key, r.channel_id, r.store_id,
       CASE WHEN st.name IS NOT NULL THEN COALESCE(c.name, 'Canal ' || CAST(r.channel_id AS VARCHAR)) || ' - ' || st.name
            ELSE COALESCE(c.name, 'Canal ' || CAST(r.channel_id AS VARCHAR)) END AS label,
       CAST(round(CAST(r.revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue
FROM r LEFT JOIN channels c ON c.id = r.channel_id LEFT JOIN stores st ON st.id = r.store_id
