-- Revenue and units of the 90 latest dates with sales.
WITH daily AS (
    SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr,
           CAST(SUM(quantity_sold) AS BIGINT) AS units
    FROM sale_records GROUP BY sale_date
)
SELECT * FROM (SELECT * FROM daily ORDER BY sale_date DESC LIMIT 90) ORDER BY sale_date
