-- Creation requests turned down, with the reason.
WITH r AS (SELECT * FROM catalog_requests WHERE action = 'create_product'),
flagged AS (
    SELECT *, (sku IS NULL OR sku = '' OR name IS NULL OR name = '' OR unit_price IS NULL OR unit_price = 0
               OR cost_price IS NULL OR cost_price = 0) AS missing
    FROM r
), accepted AS (
    SELECT request_id FROM flagged
    WHERE NOT missing
      AND lower(rtrim(sku)) NOT IN (SELECT lower(rtrim(sku)) FROM catalog_products WHERE sku IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(sku)) ORDER BY requested_at, request_id) = 1
)
SELECT request_id, CASE WHEN missing THEN 'missing_fields' ELSE 'sku_taken' END AS reason
FROM flagged WHERE request_id NOT IN (SELECT request_id FROM accepted) ORDER BY request_id
