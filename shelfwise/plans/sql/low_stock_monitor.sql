-- Active low-stock products once every stock change (highest seq per product) is applied.
WITH latest AS (
    SELECT * FROM stock_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT CAST(COUNT(*) FILTER (WHERE COALESCE(u.is_active, p.is_active)
                             AND COALESCE(u.quantity_in_stock, p.quantity_in_stock) <= COALESCE(u.reorder_level, p.reorder_level))
            AS BIGINT) AS low_stock_items
FROM catalog_products p LEFT JOIN latest u ON u.id = p.id
