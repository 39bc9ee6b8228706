-- New low-stock then overstock alerts, numbered after the greatest stored alert id.
WITH new AS (
    SELECT p.id AS product_id, 'low_stock' AS alert_type, 0 AS type_rank,
           CASE WHEN p.quantity_in_stock = 0 THEN 'critical' ELSE 'warning' END AS severity,
           p.name || ': Only ' || CAST(p.quantity_in_stock AS VARCHAR) || ' units left (reorder level: '
               || CAST(p.reorder_level AS VARCHAR) || ')' AS message
    FROM catalog_products p
    WHERE p.is_active AND p.quantity_in_stock <= p.reorder_level
      AND NOT EXISTS (SELECT 1 FROM stock_alerts a WHERE a.product_id = p.id AND a.alert_type = 'low_stock' AND NOT a.is_resolved)
    UNION ALL
    SELECT p.id, 'overstock', 1, 'info',
           p.name || ': Overstock detected (' || CAST(p.quantity_in_stock AS VARCHAR) || ' units, 5× above reorder level)'
    FROM catalog_products p
    WHERE p.is_active AND p.quantity_in_stock > 5 * p.reorder_level
      AND NOT EXISTS (SELECT 1 FROM stock_alerts a WHERE a.product_id = p.id AND a.alert_type = 'overstock' AND NOT a.is_resolved)
)
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM stock_alerts) + row_number() OVER (ORDER BY type_rank, product_id) AS BIGINT) AS id,
       product_id, alert_type, severity, message, false AS is_read, false AS is_resolved,
       TIMESTAMP '2024-12-31 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS resolved_at
FROM new ORDER BY id
