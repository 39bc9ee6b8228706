-- Revenue and units per Sunday-based week key.
WITH yw_lines AS (
    SELECT *, sale_date - CAST(dayofweek(sale_date) AS INTEGER) AS sun FROM sale_records
), yw AS (
    SELECT CAST(year(sun) * 100 + (dayofyear(sun) - 1) // 7 + 1 AS INTEGER) AS yearweek,
           CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr, CAST(SUM(quantity_sold) AS BIGINT) AS units
    FROM yw_lines GROUP BY 1
)
SELECT * FROM yw ORDER BY yearweek
