-- Active products with category and supplier names, classes and stock value, by name.
-- The file keeps NULL and empty text alike as an empty quoted value.
SELECT NULLIF(p.sku, '') AS sku, NULLIF(p.name, '') AS name, NULLIF(c.name, '') AS category, NULLIF(s.name, '') AS supplier,
       p.unit_price, p.cost_price, p.quantity_in_stock, p.reorder_level, NULLIF(p.abc_class, '') AS abc_class,
       NULLIF(p.stock_classification, '') AS stock_classification,
       CAST(p.quantity_in_stock * p.cost_price AS DECIMAL(23,2)) AS inventory_value_inr
FROM catalog_products p LEFT JOIN product_categories c ON c.id = p.category_id LEFT JOIN supply_partners s ON s.id = p.supplier_id
WHERE p.is_active ORDER BY lower(strip_accents(p.name)), p.id
