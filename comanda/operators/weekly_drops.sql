-- Weeks whose completed revenue fell 20% or more against the previous observed week.
WITH w AS (SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
                  CAST(SUM(total_amount) AS DOUBLE) AS revenue
           FROM sale_orders WHERE sale_status_desc = 'COMPLETED' GROUP BY 1),
p AS (SELECT week_start, revenue, LAG(revenue) OVER (ORDER BY week_start) AS prev_revenue FROM w)
SELECT week_start, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN 100.0 * (revenue - prev_revenue) / prev_revenue END AS change_pct,
       COALESCE(CASE WHEN prev_revenue <> 0 THEN 100.0 * (revenue - prev_revenue) / prev_revenue END <= -20, false) AS flagged
FROM p
