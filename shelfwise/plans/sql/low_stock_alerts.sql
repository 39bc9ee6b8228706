-- Low-stock alerts due now.
SELECT p.id AS product_id, CASE WHEN p.quantity_in_stock = 0 THEN 'critical' ELSE 'warning' END AS severity,
       p.name || ': Only ' || CAST(p.quantity_in_stock AS VARCHAR) || ' units left (reorder level: '
           || CAST(p.reorder_level AS VARCHAR) || ')' AS message
FROM catalog_products p
WHERE p.is_active AND p.quantity_in_stock <= p.reorder_level
  AND NOT EXISTS (SELECT 1 FROM stock_alerts a WHERE a.product_id = p.id AND a.alert_type = 'low_stock' AND NOT a.is_resolved)
ORDER BY p.id
