-- Revenue and units per date from 2024-10-02 (90 days before 2024-12-31) onward.
SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr, CAST(SUM(quantity_sold) AS BIGINT) AS units
FROM sale_records WHERE sale_date >= DATE '2024-10-02' GROUP BY sale_date ORDER BY sale_date
