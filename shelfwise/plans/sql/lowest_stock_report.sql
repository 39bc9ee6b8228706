-- The fifteen active low-stock products with the least stock.
SELECT CAST(row_number() OVER (ORDER BY quantity_in_stock, id) AS INTEGER) AS rank, id, name, quantity_in_stock,
       reorder_level
FROM catalog_products WHERE is_active AND quantity_in_stock <= reorder_level
ORDER BY quantity_in_stock, id LIMIT 15
