-- The catalog after applying edit patches: newest listed edit wins per field.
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
), latest AS (
    SELECT id,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'name')) AS set_name,
           arg_max_null(name, seq) FILTER (WHERE list_contains(set_fields, 'name')) AS v_name,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'description')) AS set_description,
           arg_max_null(description, seq) FILTER (WHERE list_contains(set_fields, 'description')) AS v_description,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'category_id')) AS set_category_id,
           arg_max_null(category_id, seq) FILTER (WHERE list_contains(set_fields, 'category_id')) AS v_category_id,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'supplier_id')) AS set_supplier_id,
           arg_max_null(supplier_id, seq) FILTER (WHERE list_contains(set_fields, 'supplier_id')) AS v_supplier_id,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'unit_price')) AS set_unit_price,
           arg_max_null(unit_price, seq) FILTER (WHERE list_contains(set_fields, 'unit_price')) AS v_unit_price,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'cost_price')) AS set_cost_price,
           arg_max_null(cost_price, seq) FILTER (WHERE list_contains(set_fields, 'cost_price')) AS v_cost_price,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'quantity_in_stock')) AS set_quantity_in_stock,
           arg_max_null(quantity_in_stock, seq) FILTER (WHERE list_contains(set_fields, 'quantity_in_stock')) AS v_quantity_in_stock,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'reorder_level')) AS set_reorder_level,
           arg_max_null(reorder_level, seq) FILTER (WHERE list_contains(set_fields, 'reorder_level')) AS v_reorder_level,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'reorder_quantity')) AS set_reorder_quantity,
           arg_max_null(reorder_quantity, seq) FILTER (WHERE list_contains(set_fields, 'reorder_quantity')) AS v_reorder_quantity,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'unit_of_measure')) AS set_unit_of_measure,
           arg_max_null(unit_of_measure, seq) FILTER (WHERE list_contains(set_fields, 'unit_of_measure')) AS v_unit_of_measure,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'weight_kg')) AS set_weight_kg,
           arg_max_null(weight_kg, seq) FILTER (WHERE list_contains(set_fields, 'weight_kg')) AS v_weight_kg,
           MAX(seq) FILTER (WHERE list_contains(set_fields, 'is_active')) AS set_is_active,
           arg_max_null(is_active, seq) FILTER (WHERE list_contains(set_fields, 'is_active')) AS v_is_active
    FROM accepted GROUP BY id
)
SELECT p.id,
       CASE WHEN l.set_name IS NOT NULL THEN l.v_name ELSE p.name END AS name,
       CASE WHEN l.set_description IS NOT NULL THEN l.v_description ELSE p.description END AS description,
       CASE WHEN l.set_category_id IS NOT NULL THEN l.v_category_id ELSE p.category_id END AS category_id,
       CASE WHEN l.set_supplier_id IS NOT NULL THEN l.v_supplier_id ELSE p.supplier_id END AS supplier_id,
       CASE WHEN l.set_unit_price IS NOT NULL THEN l.v_unit_price ELSE p.unit_price END AS unit_price,
       CASE WHEN l.set_cost_price IS NOT NULL THEN l.v_cost_price ELSE p.cost_price END AS cost_price,
       CASE WHEN l.set_quantity_in_stock IS NOT NULL THEN l.v_quantity_in_stock ELSE p.quantity_in_stock END AS quantity_in_stock,
       CASE WHEN l.set_reorder_level IS NOT NULL THEN l.v_reorder_level ELSE p.reorder_level END AS reorder_level,
       CASE WHEN l.set_reorder_quantity IS NOT NULL THEN l.v_reorder_quantity ELSE p.reorder_quantity END AS reorder_quantity,
       CASE WHEN l.set_unit_of_measure IS NOT NULL THEN l.v_unit_of_measure ELSE p.unit_of_measure END AS unit_of_measure,
       CASE WHEN l.set_weight_kg IS NOT NULL THEN l.v_weight_kg ELSE p.weight_kg END AS weight_kg,
       CASE WHEN l.set_is_active IS NOT NULL THEN l.v_is_active ELSE p.is_active END AS is_active
FROM catalog_products p LEFT JOIN latest l ON l.id = p.id
ORDER BY p.id
