-- Active low-stock products with shortage, supplier, lead time and category.
SELECT p.id, p.sku, p.name, p.quantity_in_stock, p.reorder_level,
       CAST(p.reorder_level - p.quantity_in_stock AS INTEGER) AS shortage_qty,
       s.name AS supplier_name, s.lead_time_days, c.name AS category
FROM catalog_products p LEFT JOIN supply_partners s ON s.id = p.supplier_id LEFT JOIN product_categories c ON c.id = p.category_id
WHERE p.is_active AND p.quantity_in_stock <= p.reorder_level
ORDER BY shortage_qty DESC, p.id
