-- Daily units and revenue per product from 2024-12-01 (30 days before 2024-12-31) onward.
SELECT product_id, sale_date, CAST(SUM(quantity_sold) AS BIGINT) AS qty, CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr
FROM sale_records WHERE sale_date >= DATE '2024-12-01' GROUP BY product_id, sale_date ORDER BY product_id, sale_date
