-- Revenue per channel with its share of all revenue.
WITH c AS (
  SELECT channel_id, SUM(total_amount) AS revenue, COUNT(*) AS orders
  FROM sale_orders GROUP BY channel_id),
t AS (SELECT SUM(revenue) AS total FROM c)
SELECT c.channel_id, ch.name AS channel_name,
       CAST(c.revenue AS DECIMAL(20,2)) AS revenue,
       CAST(c.orders AS BIGINT) AS orders,
       CAST(c.revenue AS DOUBLE) / c.orders AS avg_ticket,
       COALESCE(100.0 * CAST(c.revenue AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0), 0) AS pct
FROM c CROSS JOIN t LEFT JOIN channels ch ON ch.id = c.channel_id
