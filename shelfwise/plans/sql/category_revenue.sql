-- Revenue per category of known products.
SELECT p.category_id, CAST(SUM(s.total_amount) AS DECIMAL(24,2)) AS revenue_inr
FROM sale_records s JOIN catalog_products p ON p.id = s.product_id
WHERE p.category_id IS NOT NULL
GROUP BY p.category_id ORDER BY p.category_id
