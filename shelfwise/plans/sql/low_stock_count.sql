-- Number of active products at or below their reorder level.
SELECT CAST(COUNT(*) AS BIGINT) AS low_stock_items FROM catalog_products
WHERE is_active AND quantity_in_stock <= reorder_level
