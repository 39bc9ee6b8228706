-- Active flags after the deactivation requests.
SELECT p.id, CASE WHEN p.id IN (SELECT product_id FROM catalog_requests WHERE action = 'deactivate_product' AND product_id IS NOT NULL)
                  THEN false ELSE p.is_active END AS is_active
FROM catalog_products p ORDER BY p.id
