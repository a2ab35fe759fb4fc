-- Days of a store far from the median of its same weekdays, in units of the median distance.
WITH b AS (SELECT MIN(CAST(created_at AS DATE)) AS lo, MAX(CAST(created_at AS DATE)) AS hi FROM sale_orders),
g AS (SELECT store_id, CAST(UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT store_id FROM sale_orders), b),
d AS (SELECT store_id, CAST(created_at AS DATE) AS day,
             CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'COMPLETED') AS DOUBLE) AS orders,
             CAST(SUM(total_amount) FILTER (WHERE sale_status_desc = 'COMPLETED') AS DOUBLE) AS revenue,
             CAST(COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') AS DOUBLE) AS cancelled,
             AVG(production_seconds) FILTER (WHERE sale_status_desc = 'COMPLETED') / 60 AS prep,
             AVG(delivery_seconds) FILTER (WHERE sale_status_desc = 'COMPLETED') / 60 AS deliv
      FROM sale_orders GROUP BY 1, 2),
v AS (SELECT store_id, day, 'orders' AS measure, COALESCE(orders, 0) AS value FROM g LEFT JOIN d USING (store_id, day)
      UNION ALL SELECT store_id, day, 'revenue', COALESCE(revenue, 0) FROM g LEFT JOIN d USING (store_id, day)
      UNION ALL SELECT store_id, day, 'cancelled', COALESCE(cancelled, 0) FROM g LEFT JOIN d USING (store_id, day)
      UNION ALL SELECT store_id, day, 'prep_minutes', prep FROM d WHERE prep IS NOT NULL
      UNION ALL SELECT store_id, day, 'delivery_minutes', deliv FROM d WHERE deliv IS NOT NULL),
u AS (SELECT store_id, measure, dayofweek(day) AS w, quantile_cont(value, 0.5) AS usual FROM v GROUP BY 1, 2, 3),
s AS (SELECT v.*, u.usual, u.w FROM v JOIN u ON u.store_id = v.store_id AND u.measure = v.measure AND u.w = dayofweek(v.day)),
m AS (SELECT store_id, measure, w, quantile_cont(abs(value - usual), 0.5) AS spread FROM s GROUP BY 1, 2, 3)
SELECT store_id, day, measure, value, usual, 0.6745 * (value - usual) / spread AS score
FROM s JOIN m USING (store_id, measure, w)
WHERE spread >= 0.000001 AND abs(0.6745 * (value - usual) / spread) >= 3.5
