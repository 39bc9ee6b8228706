-- Active products whose name or SKU contains 'rice', ignoring case and accents.
SELECT p.id, p.sku, p.name, p.unit_price, p.cost_price, p.quantity_in_stock, p.reorder_level, p.abc_class,
       p.stock_classification, c.name AS category, s.name AS supplier,
       p.quantity_in_stock <= p.reorder_level AS is_low_stock,
       CAST(p.quantity_in_stock * p.cost_price AS DECIMAL(23,2)) AS inventory_value_inr
FROM catalog_products p LEFT JOIN product_categories c ON c.id = p.category_id LEFT JOIN supply_partners s ON s.id = p.supplier_id
WHERE p.is_active AND (contains(lower(strip_accents(p.name)), 'rice') OR contains(lower(strip_accents(p.sku)), 'rice'))
ORDER BY p.id
