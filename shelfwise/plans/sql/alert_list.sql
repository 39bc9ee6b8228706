-- The 50 newest alerts with product name and SKU.
SELECT a.id, a.product_id, a.alert_type, a.severity, a.message, a.is_read, a.is_resolved, a.created_at, a.resolved_at,
       p.name AS product_name, p.sku
FROM stock_alerts a LEFT JOIN catalog_products p ON p.id = a.product_id
ORDER BY a.created_at DESC, a.id LIMIT 50
