-- First and last order time and their dates.
SELECT MIN(created_at) AS min_created_at, MAX(created_at) AS max_created_at,
       CAST(MIN(created_at) AS DATE) AS min_date, CAST(MAX(created_at) AS DATE) AS max_date
FROM sale_orders
