-- Units and sale lines per product and selling day, with the day number.
WITH d AS (
    SELECT product_id, sale_date, CAST(SUM(quantity_sold) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS sale_count
    FROM sale_records GROUP BY product_id, sale_date
)
SELECT product_id, sale_date, units, sale_count,
       CAST(sale_date - MIN(sale_date) OVER (PARTITION BY product_id) AS INTEGER) AS day_num
FROM d ORDER BY product_id, sale_date
