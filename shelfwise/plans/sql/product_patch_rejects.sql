-- Edit patches turned down, with the reason.
WITH patches AS (SELECT DISTINCT ON (patch_id) * FROM product_patches ORDER BY patch_id),
flagged AS (
    SELECT patch_id, id, seq,
           CASE WHEN id NOT IN (SELECT id FROM catalog_products) THEN 'not_found'
                WHEN len(list_intersect(set_fields, ['name', 'description', 'category_id', 'supplier_id', 'unit_price',
                                                    'cost_price', 'quantity_in_stock', 'reorder_level', 'reorder_quantity',
                                                    'unit_of_measure', 'weight_kg', 'is_active'])) = 0 THEN 'no_fields'
                WHEN (list_contains(set_fields, 'name') AND name IS NULL)
                  OR (list_contains(set_fields, 'unit_price') AND unit_price IS NULL)
                  OR (list_contains(set_fields, 'cost_price') AND cost_price IS NULL)
                  OR (list_contains(set_fields, 'quantity_in_stock') AND quantity_in_stock IS NULL)
                  OR (list_contains(set_fields, 'reorder_level') AND reorder_level IS NULL)
                  OR (list_contains(set_fields, 'reorder_quantity') AND reorder_quantity IS NULL) THEN 'null_required'
           END AS reason
    FROM patches
)
SELECT patch_id, id, seq, reason FROM flagged WHERE reason IS NOT NULL ORDER BY patch_id
