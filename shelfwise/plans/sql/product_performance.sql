-- Revenue, units, cost of goods, gross profit and stock value per active product.
WITH s AS (SELECT product_id, SUM(total_amount) AS rev, SUM(quantity_sold) AS units FROM sale_records GROUP BY product_id)
SELECT p.id, p.sku, p.name, p.unit_price, p.cost_price, p.quantity_in_stock, p.reorder_level, p.abc_class,
       p.stock_classification, c.name AS category,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(24,2)) AS total_revenue_inr,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS total_units_sold,
       CAST(COALESCE(s.units, 0) * p.cost_price AS DECIMAL(24,2)) AS total_cost_inr,
       CAST(COALESCE(s.rev, 0) - COALESCE(s.units, 0) * p.cost_price AS DECIMAL(25,2)) AS gross_profit_inr,
       CAST(p.quantity_in_stock * p.cost_price AS DECIMAL(23,2)) AS inventory_value_inr
FROM catalog_products p LEFT JOIN s ON s.product_id = p.id LEFT JOIN product_categories c ON c.id = p.category_id
WHERE p.is_active ORDER BY p.id
