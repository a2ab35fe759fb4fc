-- Monthly revenue by store as known at every later start of a month, each report worked out on its own.
WITH k AS (SELECT CAST(d AS DATE) AS known_at FROM (
       SELECT UNNEST(generate_series(DATE_TRUNC('month', lo), DATE_TRUNC('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS d
       FROM (SELECT (SELECT MIN(created_at) FROM sale_orders) AS lo,
                    GREATEST((SELECT MAX(created_at) FROM sale_orders), (SELECT MAX(ingested_at) FROM order_changes)) AS hi))),
w AS (SELECT k.known_at, c.sale_id, c.sale_status_desc, c.total_amount,
             ROW_NUMBER() OVER (PARTITION BY k.known_at, c.sale_id ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
      FROM k JOIN order_changes c ON c.ingested_at < k.known_at),
s AS (SELECT CAST(DATE_TRUNC('month', o.created_at) AS DATE) AS order_month, o.store_id, k.known_at,
             CASE WHEN w.sale_id IS NULL THEN o.sale_status_desc ELSE w.sale_status_desc END AS status,
             CASE WHEN w.sale_id IS NULL THEN o.total_amount ELSE w.total_amount END AS amount
      FROM sale_orders o JOIN k ON k.known_at > o.created_at
      LEFT JOIN w ON w.rn = 1 AND w.known_at = k.known_at AND w.sale_id = o.id),
r AS (SELECT order_month, store_id, known_at, COUNT(*) FILTER (status = 'COMPLETED') AS orders,
             COALESCE(SUM(amount) FILTER (status = 'COMPLETED'), 0) AS revenue FROM s GROUP BY ALL)
SELECT *, revenue - LAG(revenue) OVER (PARTITION BY order_month, store_id ORDER BY known_at) AS revenue_change FROM r
