-- Products per stock velocity class, every class present.
WITH vel_months AS (
    SELECT product_id, date_trunc('month', sale_date) AS mon, SUM(quantity_sold) AS units,
           MAX(sale_date) AS last_d
    FROM sale_records GROUP BY 1, 2
), vel_products AS (
    SELECT product_id, AVG(CAST(units AS DOUBLE)) AS avg_monthly_units,
           CAST(MAX(last_d) AS DATE) AS last_sale_date
    FROM vel_months GROUP BY product_id
), vel AS (
    SELECT v.product_id, v.avg_monthly_units, v.last_sale_date,
           CASE WHEN v.last_sale_date < c.cutoff THEN 'dead'
                WHEN v.avg_monthly_units >= 30 THEN 'fast'
                WHEN v.avg_monthly_units >= 5 THEN 'slow'
                ELSE 'dead' END AS stock_classification
    FROM vel_products v, (SELECT CAST(MAX(sale_date) AS DATE) - 90 AS cutoff FROM sale_records) c
), classes AS (SELECT * FROM (VALUES ('fast', 0), ('slow', 1), ('dead', 2)) t(stock_classification, pos))
SELECT c.stock_classification, CAST(COUNT(v.product_id) AS BIGINT) AS products
FROM classes c LEFT JOIN vel v ON v.stock_classification = c.stock_classification
GROUP BY c.stock_classification, c.pos ORDER BY c.pos
