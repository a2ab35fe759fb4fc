-- Discount reasons of completed, actually discounted orders.
SELECT discount_reason,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CAST(SUM(total_discount) AS DECIMAL(20,2)) AS total_discount_value,
       AVG(CAST(total_discount AS DOUBLE)) AS avg_discount
FROM sale_orders
WHERE sale_status_desc = 'COMPLETED' AND discount_reason IS NOT NULL AND total_discount > 0
GROUP BY discount_reason
