-- One adjustment per accepted edit that sets the stock level, with its change.
WITH fields AS (
    SELECT unnest(['name', 'description', 'category_id', 'supplier_id', 'unit_price', 'cost_price', 'quantity_in_stock',
                   'reorder_level', 'reorder_quantity', 'unit_of_measure', 'weight_kg', 'is_active']) AS f
), patches AS (
    SELECT DISTINCT ON (patch_id) * FROM product_patches ORDER BY patch_id
), accepted AS (
    SELECT pa.* FROM patches pa
    WHERE pa.id IN (SELECT id FROM catalog_products)
      AND len(list_intersect(pa.set_fields, (SELECT list(f) FROM fields))) > 0
      AND NOT ((list_contains(pa.set_fields, 'name') AND pa.name IS NULL)
            OR (list_contains(pa.set_fields, 'unit_price') AND pa.unit_price IS NULL)
            OR (list_contains(pa.set_fields, 'cost_price') AND pa.cost_price IS NULL)
            OR (list_contains(pa.set_fields, 'quantity_in_stock') AND pa.quantity_in_stock IS NULL)
            OR (list_contains(pa.set_fields, 'reorder_level') AND pa.reorder_level IS NULL)
            OR (list_contains(pa.set_fields, 'reorder_quantity') AND pa.reorder_quantity IS NULL))
), stock AS (
    SELECT a.patch_id, a.id, a.seq, a.created_by, a.quantity_in_stock,
           LAG(a.quantity_in_stock) OVER (PARTITION BY a.id ORDER BY a.seq) AS before
    FROM accepted a WHERE list_contains(a.set_fields, 'quantity_in_stock')
)
SELECT s.patch_id, s.id AS product_id, 'adjustment' AS transaction_type, s.quantity_in_stock AS quantity,
       CAST(s.quantity_in_stock - COALESCE(s.before, p.quantity_in_stock) AS INTEGER) AS quantity_delta,
       'Manual stock adjustment via admin' AS notes, s.created_by, s.seq
FROM stock s JOIN catalog_products p ON p.id = s.id
ORDER BY s.patch_id
