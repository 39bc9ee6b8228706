-- Overstock alerts due now.
SELECT p.id AS product_id, 'info' AS severity,
       p.name || ': Overstock detected (' || CAST(p.quantity_in_stock AS VARCHAR) || ' units, 5× above reorder level)' AS message
FROM catalog_products p
WHERE p.is_active AND p.quantity_in_stock > 5 * p.reorder_level
  AND NOT EXISTS (SELECT 1 FROM stock_alerts a WHERE a.product_id = p.id AND a.alert_type = 'overstock' AND NOT a.is_resolved)
ORDER BY p.id
