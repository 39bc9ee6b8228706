-- Revenue and units of the 52 latest Monday-to-Sunday weeks with sales.
WITH weeks AS (
    SELECT CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS DATE) AS week_start,
           CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr, CAST(SUM(quantity_sold) AS BIGINT) AS units
    FROM sale_records GROUP BY 1
)
SELECT week_start, strftime(week_start, '%Y-%m-%d') || '/' || strftime(week_start + 6, '%Y-%m-%d') AS week_label,
       revenue_inr, units
FROM (SELECT * FROM weeks ORDER BY week_start DESC LIMIT 52) ORDER BY week_start
