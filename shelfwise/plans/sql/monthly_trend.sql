-- Revenue and units of every calendar month with sales.
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr,
       CAST(SUM(quantity_sold) AS BIGINT) AS units
FROM sale_records GROUP BY 1 ORDER BY 1
