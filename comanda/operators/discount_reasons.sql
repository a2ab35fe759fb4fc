-- The ten most frequent discount reasons as stored.
SELECT discount_reason,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CAST(COALESCE(SUM(total_discount), 0) AS DECIMAL(20,2)) AS total_discount_value,
       AVG(CAST(total_discount AS DOUBLE)) AS avg_discount
FROM sale_orders
WHERE discount_reason IS NOT NULL AND discount_reason <> ''
GROUP BY discount_reason
ORDER BY occurrences DESC, discount_reason
LIMIT 10
