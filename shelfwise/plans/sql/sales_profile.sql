-- One-row profile of the sales and catalog tables.
SELECT CAST(COUNT(*) AS BIGINT) AS sales_rows, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS distinct_invoices,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM catalog_products) AS catalog_products,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products_sold,
       CAST(COUNT(*) FILTER (WHERE product_id NOT IN (SELECT id FROM catalog_products)) AS BIGINT) AS unknown_product_rows,
       MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(24,2)) AS revenue_inr,
       CAST(COUNT(DISTINCT sale_date) AS BIGINT) AS selling_days,
       CAST(COALESCE(SUM(total_amount), 0) AS DOUBLE) / CAST(COUNT(DISTINCT sale_date) AS DOUBLE) AS mean_daily_revenue_inr
FROM sale_records
