-- Revenue, units and distinct invoices per sale date and category.
SELECT s.sale_date, p.category_id, c.name AS category_name, CAST(SUM(s.total_amount) AS DECIMAL(24,2)) AS revenue_inr,
       CAST(SUM(s.quantity_sold) AS BIGINT) AS units, CAST(COUNT(DISTINCT s.invoice_no) AS BIGINT) AS transactions
FROM sale_records s JOIN catalog_products p ON p.id = s.product_id JOIN product_categories c ON c.id = p.category_id
GROUP BY s.sale_date, p.category_id, c.name
ORDER BY s.sale_date, p.category_id
