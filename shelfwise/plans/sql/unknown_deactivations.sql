-- Deactivation requests naming products missing from the catalog.
SELECT DISTINCT request_id, product_id, 'not_found' AS reason FROM catalog_requests
WHERE action = 'deactivate_product' AND product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM catalog_products)
ORDER BY request_id, product_id
