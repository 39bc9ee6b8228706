-- Page 2 (20 per page) of active low-stock products by unit price descending, with totals.
WITH f AS (
    SELECT p.id, p.sku, p.name, p.unit_price, p.quantity_in_stock, p.reorder_level, c.name AS category, s.name AS supplier,
           p.quantity_in_stock <= p.reorder_level AS is_low_stock,
           CAST(p.quantity_in_stock * p.cost_price AS DECIMAL(23,2)) AS inventory_value_inr
    FROM catalog_products p LEFT JOIN product_categories c ON c.id = p.category_id LEFT JOIN supply_partners s ON s.id = p.supplier_id
    WHERE p.is_active AND p.quantity_in_stock <= p.reorder_level
), n AS (
    SELECT CAST(row_number() OVER (ORDER BY unit_price DESC, id) AS BIGINT) AS position, *,
           CAST(COUNT(*) OVER () AS BIGINT) AS total
    FROM f
)
SELECT position, id, sku, name, unit_price, quantity_in_stock, reorder_level, category, supplier, is_low_stock,
       inventory_value_inr, total, CAST(ceil(total / 20.0) AS BIGINT) AS pages
FROM n WHERE position BETWEEN 21 AND 40 ORDER BY position
