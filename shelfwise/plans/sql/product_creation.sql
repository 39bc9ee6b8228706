-- Products created from creation requests: defaults, rejections and new ids.
WITH r AS (SELECT * FROM catalog_requests WHERE action = 'create_product'),
valid AS (
    SELECT * FROM r
    WHERE NOT (sku IS NULL OR sku = '' OR name IS NULL OR name = '' OR unit_price IS NULL OR unit_price = 0
               OR cost_price IS NULL OR cost_price = 0)
), fresh AS (
    SELECT * FROM valid v
    WHERE lower(rtrim(v.sku)) NOT IN (SELECT lower(rtrim(sku)) FROM catalog_products WHERE sku IS NOT NULL)
), accepted AS (
    SELECT * FROM fresh QUALIFY row_number() OVER (PARTITION BY lower(rtrim(sku)) ORDER BY requested_at, request_id) = 1
)
SELECT request_id,
       CAST((SELECT COALESCE(MAX(id), 0) FROM catalog_products) + row_number() OVER (ORDER BY requested_at, request_id) AS BIGINT) AS id,
       sku, name, NULLIF(description, '') AS description, NULLIF(category_id, 0) AS category_id,
       NULLIF(supplier_id, 0) AS supplier_id, unit_price, cost_price,
       CAST(COALESCE(NULLIF(quantity_in_stock, 0), 0) AS INTEGER) AS quantity_in_stock,
       CAST(COALESCE(NULLIF(reorder_level, 0), 10) AS INTEGER) AS reorder_level,
       CAST(COALESCE(NULLIF(reorder_quantity, 0), 50) AS INTEGER) AS reorder_quantity,
       COALESCE(NULLIF(unit_of_measure, ''), 'units') AS unit_of_measure,
       NULLIF(weight_kg, 0) AS weight_kg, true AS is_active
FROM accepted ORDER BY id
