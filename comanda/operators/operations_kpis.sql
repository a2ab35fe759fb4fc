-- Unweighted means of per-store prep figures and the overall cancellation rate.
WITH p AS (
  SELECT store_id,
         AVG(CAST(production_seconds AS DOUBLE) / 60) FILTER (WHERE sale_status_desc = 'COMPLETED') AS a,
         quantile_cont(CAST(production_seconds AS DOUBLE) / 60, 0.9) FILTER (WHERE sale_status_desc = 'COMPLETED') AS p
  FROM sale_orders GROUP BY store_id)
SELECT (SELECT AVG(a) FROM p) AS avg_prep_minutes,
       (SELECT AVG(p) FROM p) AS avg_p90_prep_minutes,
       (SELECT COALESCE(100.0 * COUNT(*) FILTER (WHERE sale_status_desc = 'CANCELLED') / NULLIF(COUNT(*), 0), 0)
        FROM sale_orders) AS cancellation_rate
