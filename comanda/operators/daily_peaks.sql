-- Days at least twice the mean daily completed revenue.
WITH d AS (SELECT CAST(created_at AS DATE) AS day, CAST(SUM(total_amount) AS DOUBLE) AS revenue,
                  CAST(COUNT(*) AS BIGINT) AS orders
           FROM sale_orders WHERE sale_status_desc = 'COMPLETED' GROUP BY 1),
s AS (SELECT AVG(revenue) AS m, stddev_samp(revenue) AS sd FROM d)
SELECT d.day, d.revenue, d.orders, s.m AS mean_revenue, s.sd AS std_revenue,
       CASE WHEN s.sd <> 0 THEN (d.revenue - s.m) / s.sd END AS z_score,
       d.revenue / s.m AS multiple,
       COALESCE(d.revenue / s.m >= 2, false) AS flagged
FROM d CROSS JOIN s
