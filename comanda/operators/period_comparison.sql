-- The last 30 days of data against the 30 days before: totals and mean hotspot delivery time.
WITH b AS (SELECT CAST(CAST(MAX(created_at) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS e FROM sale_orders),
p AS (SELECT 'current' AS period, e - INTERVAL 30 DAY AS lo, e AS hi FROM b
      UNION ALL SELECT 'previous', e - INTERVAL 60 DAY, e - INTERVAL 30 DAY FROM b),
o AS (SELECT p.period, s.* FROM sale_orders s JOIN p ON s.created_at >= p.lo AND s.created_at < p.hi),
daily AS (SELECT period, CAST(created_at AS DATE) AS d, SUM(total_amount) AS rev, COUNT(*) AS n,
                 CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS t
          FROM o WHERE sale_status_desc = 'COMPLETED' GROUP BY 1, 2),
tot AS (SELECT p.period, CAST(COALESCE(SUM(rev), 0) AS DOUBLE) AS revenue,
               CAST(COALESCE(SUM(n), 0) AS DOUBLE) AS orders, COALESCE(AVG(t), 0) AS avg_ticket
        FROM p LEFT JOIN daily ON daily.period = p.period GROUP BY 1),
groups AS (SELECT o.period, CAST(o.created_at AS DATE) AS d, a.city, a.neighborhood AS nb,
                  COUNT(*) AS cnt, AVG(CAST(o.delivery_seconds AS DOUBLE) / 60) AS avgm,
                  quantile_cont(CAST(o.delivery_seconds AS DOUBLE) / 60, 0.9) AS p90
           FROM o JOIN delivery_addresses a ON a.sale_id = o.id
           WHERE o.sale_status_desc = 'COMPLETED' AND o.delivery_seconds IS NOT NULL
           GROUP BY 1, 2, 3, 4),
hot AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY period ORDER BY p90 DESC, cnt DESC, d,
                                     city ASC NULLS FIRST, nb ASC NULLS FIRST) AS rn FROM groups),
hd AS (SELECT p.period, AVG(hot.avgm) AS avg_delivery
       FROM p LEFT JOIN hot ON hot.period = p.period AND hot.rn <= 5 GROUP BY 1),
v AS (SELECT tot.period, tot.revenue, tot.orders, tot.avg_ticket,
             CASE WHEN tot.period = 'current' THEN COALESCE(hd.avg_delivery, 0) ELSE hd.avg_delivery END AS avg_delivery
      FROM tot JOIN hd ON hd.period = tot.period),
m AS (SELECT 'revenue' AS measure, MAX(revenue) FILTER (WHERE period = 'current') AS current,
             MAX(revenue) FILTER (WHERE period = 'previous') AS previous FROM v
      UNION ALL SELECT 'orders', MAX(orders) FILTER (WHERE period = 'current'), MAX(orders) FILTER (WHERE period = 'previous') FROM v
      UNION ALL SELECT 'avg_ticket', MAX(avg_ticket) FILTER (WHERE period = 'current'), MAX(avg_ticket) FILTER (WHERE period = 'previous') FROM v
      UNION ALL SELECT 'avg_delivery', MAX(avg_delivery) FILTER (WHERE period = 'current'), MAX(avg_delivery) FILTER (WHERE period = 'previous') FROM v)
SELECT measure, current, previous,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL
            WHEN measure = 'avg_delivery' THEN 100.0 * (previous - current) / previous
            ELSE 100.0 * (current - previous) / previous END AS change_pct
FROM m
