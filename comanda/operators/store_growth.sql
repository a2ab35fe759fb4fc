-- Five stores with the highest mean month-on-month growth of at least 4%.
WITH m AS (SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
                  CAST(SUM(total_amount) AS DOUBLE) AS revenue
           FROM sale_orders WHERE sale_status_desc = 'COMPLETED' GROUP BY 1, 2),
g AS (SELECT store_id, month, revenue, LAG(revenue) OVER (PARTITION BY store_id ORDER BY month) AS prev FROM m),
s AS (SELECT store_id, AVG(CASE WHEN prev > 0 THEN 100.0 * (revenue - prev) / prev END) AS avg_growth_pct,
             CAST(COUNT(*) AS INTEGER) AS months
      FROM g GROUP BY store_id)
SELECT store_id, avg_growth_pct, months FROM s
WHERE months >= 3 AND avg_growth_pct IS NOT NULL AND avg_growth_pct >= 4
ORDER BY avg_growth_pct DESC, store_id
LIMIT 5
