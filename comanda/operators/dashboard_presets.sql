-- Totals of the period presets that end on the day of the latest order, and of the periods before them.
WITH latest AS (SELECT CAST(MAX(created_at) AS DATE) AS d FROM sale_orders),
preset AS (SELECT * FROM (VALUES ('today', 1), ('7days', 7), ('30days', 30), ('90days', 90)) v(preset, days)),
p AS (SELECT preset, 'current' AS period, CAST(d - (days - 1) AS DATE) AS first_day, d AS last_day FROM preset, latest
      UNION ALL SELECT preset, 'previous', CAST(d - (2 * days - 1) AS DATE), CAST(d - days AS DATE) FROM preset, latest),
daily AS (SELECT CAST(created_at AS DATE) AS day, SUM(total_amount) AS revenue, COUNT(*) AS n
          FROM sale_orders WHERE sale_status_desc = 'COMPLETED' GROUP BY 1)
SELECT p.preset, p.period, p.first_day, p.last_day, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS orders, COALESCE(AVG(CAST(revenue AS DOUBLE) / n), 0) AS avg_ticket
FROM p LEFT JOIN daily ON day BETWEEN first_day AND last_day GROUP BY 1, 2, 3, 4
