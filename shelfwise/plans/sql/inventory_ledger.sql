-- Every stock movement: sales, corrections taken back, and manual edits.
WITH versions AS (
    SELECT invoice_no, created_at, MIN(product_id) AS product_id, MIN(quantity_sold) AS units FROM sale_records GROUP BY ALL
), chained AS (
    SELECT *, LAG(product_id) OVER w AS old_product, LAG(units) OVER w AS old_units
    FROM versions WINDOW w AS (PARTITION BY invoice_no ORDER BY created_at)
), moves AS (
    SELECT 'sale' AS transaction_type, invoice_no, created_at, product_id, -units AS quantity FROM chained
    UNION ALL
    SELECT 'return', invoice_no, created_at, old_product, old_units FROM chained WHERE old_product IS NOT NULL
), edits AS (
    SELECT DISTINCT ON (patch_id) * FROM product_patches
    WHERE list_contains(set_fields, 'quantity_in_stock') AND quantity_in_stock IS NOT NULL
      AND NOT (list_contains(set_fields, 'name') AND name IS NULL)
      AND NOT (list_contains(set_fields, 'unit_price') AND unit_price IS NULL)
      AND NOT (list_contains(set_fields, 'cost_price') AND cost_price IS NULL)
      AND NOT (list_contains(set_fields, 'reorder_level') AND reorder_level IS NULL)
      AND NOT (list_contains(set_fields, 'reorder_quantity') AND reorder_quantity IS NULL)
), leveled AS (
    SELECT *, LAG(quantity_in_stock) OVER (PARTITION BY id ORDER BY seq) AS before FROM edits
)
SELECT m.transaction_type, m.invoice_no AS reference_no, m.created_at AS transaction_date, m.product_id,
       m.quantity, p.cost_price AS unit_cost, CAST(NULL AS BIGINT) AS created_by
FROM moves m JOIN catalog_products p ON p.id = m.product_id
UNION ALL
SELECT 'adjustment', CAST(l.patch_id AS VARCHAR), TIMESTAMP '2024-12-31', l.id,
       l.quantity_in_stock - COALESCE(l.before, p.quantity_in_stock), NULL, l.created_by
FROM leveled l JOIN catalog_products p ON p.id = l.id
