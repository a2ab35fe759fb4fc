-- Default metric request: revenue by store per day.
SELECT CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS bucket, store_id, CAST(NULL AS BIGINT) AS channel_id,
       CAST(NULL AS VARCHAR) AS product_name, CAST(NULL AS VARCHAR) AS city,
       CAST(SUM(total_amount) AS DOUBLE) AS value
FROM sale_orders GROUP BY 1, 2
