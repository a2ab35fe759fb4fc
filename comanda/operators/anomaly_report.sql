-- Findings and evidence of the four anomaly detectors with their default thresholds.
WITH c AS (SELECT * FROM sale_orders WHERE sale_status_desc = 'COMPLETED'),
d AS (SELECT CAST(created_at AS DATE) AS day, CAST(SUM(total_amount) AS DOUBLE) AS revenue FROM c GROUP BY 1),
peaks AS (SELECT day FROM d WHERE revenue / (SELECT AVG(revenue) FROM d) >= 2),
w AS (SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
             CAST(SUM(total_amount) AS DOUBLE) AS revenue FROM c GROUP BY 1),
wl AS (SELECT week_start, revenue, LAG(revenue) OVER (ORDER BY week_start) AS prev FROM w),
drops AS (SELECT week_start FROM wl WHERE prev <> 0 AND 100.0 * (revenue - prev) / prev <= -20),
sm AS (SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
              CAST(SUM(total_amount) AS DOUBLE) AS revenue FROM c GROUP BY 1, 2),
sg AS (SELECT store_id, revenue, LAG(revenue) OVER (PARTITION BY store_id ORDER BY month) AS prev FROM sm),
growth AS (SELECT store_id, AVG(CASE WHEN prev > 0 THEN 100.0 * (revenue - prev) / prev END) AS g,
                  COUNT(*) AS months FROM sg GROUP BY store_id),
grown AS (SELECT store_id, g FROM growth WHERE months >= 3 AND g IS NOT NULL AND g >= 4),
gtop AS (SELECT store_id, ROW_NUMBER() OVER (ORDER BY g DESC, store_id) AS rn FROM grown QUALIFY rn <= 5),
pm AS (SELECT l.product_id, p.name AS product_name, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
              SUM(l.quantity) AS qty
       FROM order_lines l JOIN c s ON s.id = l.sale_id JOIN products p ON p.id = l.product_id
       GROUP BY 1, 2, 3 HAVING SUM(l.quantity) >= 100
       ORDER BY qty DESC, l.product_id, month LIMIT 500),
sv AS (SELECT product_id, product_name, MIN(qty) AS lo, MAX(qty) AS hi, COUNT(*) AS months FROM pm GROUP BY 1, 2),
seasonal AS (SELECT product_id, product_name, 100.0 * (hi - lo) / lo AS v FROM sv
             WHERE months >= 3 AND lo > 0 AND 100.0 * (hi - lo) / lo >= 80),
stop AS (SELECT product_id, product_name, ROW_NUMBER() OVER (ORDER BY v DESC, product_id) AS rn
         FROM seasonal QUALIFY rn <= 5),
r AS (
  SELECT 'daily_peak' AS kind, (SELECT COUNT(*) FROM peaks) AS findings,
         (SELECT COALESCE(list(strftime(day, '%Y-%m-%d') ORDER BY day), []::VARCHAR[]) FROM peaks) AS evidence
  UNION ALL
  SELECT 'weekly_drop', (SELECT COUNT(*) FROM drops),
         (SELECT COALESCE(list(strftime(week_start, '%Y-%m-%d') ORDER BY week_start), []::VARCHAR[]) FROM drops)
  UNION ALL
  SELECT 'store_growth', (SELECT COUNT(*) FROM grown),
         (SELECT COALESCE(list(CAST(store_id AS VARCHAR) ORDER BY rn), []::VARCHAR[]) FROM gtop)
  UNION ALL
  SELECT 'product_seasonality', (SELECT COUNT(*) FROM seasonal),
         (SELECT COALESCE(list(product_name ORDER BY rn), []::VARCHAR[]) FROM stop))
SELECT kind, findings > 0 AS detected, CAST(findings AS BIGINT) AS findings, evidence,
       CAST(SUM(CASE WHEN findings > 0 THEN 1 ELSE 0 END) OVER () AS INTEGER) AS anomalies_found
FROM r
