-- Rows breaking each not-null, unique, enumeration and foreign-key rule of the stored schema.
SELECT 'catalog_products' AS table_name, 'sku' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE sku IS NULL) AS BIGINT) AS violations FROM catalog_products
UNION ALL SELECT 'catalog_products', 'name', 'not_null', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'unit_price', 'not_null', CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'cost_price', 'not_null', CAST(COUNT(*) FILTER (WHERE cost_price IS NULL) AS BIGINT) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'id', 'unique', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT id AS k, COUNT(*) AS n FROM catalog_products WHERE id IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'catalog_products', 'sku', 'unique', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT lower(strip_accents(rtrim(sku))) AS k, COUNT(*) AS n FROM catalog_products WHERE sku IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'catalog_products' AS table_name, 'abc_class' AS column_name, 'enum' AS rule, CAST(COUNT(*) FILTER (WHERE abc_class IS NOT NULL AND lower(strip_accents(rtrim(abc_class))) NOT IN ('a', 'b', 'c')) AS BIGINT) AS violations FROM catalog_products
UNION ALL SELECT 'catalog_products' AS table_name, 'stock_classification' AS column_name, 'enum' AS rule, CAST(COUNT(*) FILTER (WHERE stock_classification IS NOT NULL AND lower(strip_accents(rtrim(stock_classification))) NOT IN ('fast', 'slow', 'dead')) AS BIGINT) AS violations FROM catalog_products
UNION ALL SELECT 'catalog_products', 'category_id', 'foreign_key', CAST(COUNT(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM product_categories WHERE id IS NOT NULL)) AS BIGINT) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'supplier_id', 'foreign_key', CAST(COUNT(*) FILTER (WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM supply_partners WHERE id IS NOT NULL)) AS BIGINT) FROM catalog_products
UNION ALL SELECT 'product_categories', 'name', 'unique', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT lower(strip_accents(rtrim(name))) AS k, COUNT(*) AS n FROM product_categories WHERE name IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'sale_records', 'invoice_no', 'unique', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT lower(strip_accents(rtrim(invoice_no))) AS k, COUNT(*) AS n FROM sale_records WHERE invoice_no IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'sale_records' AS table_name, 'customer_type' AS column_name, 'enum' AS rule, CAST(COUNT(*) FILTER (WHERE customer_type IS NOT NULL AND lower(strip_accents(rtrim(customer_type))) NOT IN ('retail', 'wholesale', 'online')) AS BIGINT) AS violations FROM sale_records
UNION ALL SELECT 'sale_records', 'product_id', 'foreign_key', CAST(COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM catalog_products WHERE id IS NOT NULL)) AS BIGINT) FROM sale_records
UNION ALL SELECT 'stock_alerts' AS table_name, 'alert_type' AS column_name, 'enum' AS rule, CAST(COUNT(*) FILTER (WHERE alert_type IS NOT NULL AND lower(strip_accents(rtrim(alert_type))) NOT IN ('low_stock', 'overstock', 'dead_stock', 'high_demand', 'expiry')) AS BIGINT) AS violations FROM stock_alerts
UNION ALL SELECT 'stock_alerts' AS table_name, 'severity' AS column_name, 'enum' AS rule, CAST(COUNT(*) FILTER (WHERE severity IS NOT NULL AND lower(strip_accents(rtrim(severity))) NOT IN ('info', 'warning', 'critical')) AS BIGINT) AS violations FROM stock_alerts
UNION ALL SELECT 'stock_alerts', 'product_id', 'foreign_key', CAST(COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM catalog_products WHERE id IS NOT NULL)) AS BIGINT) FROM stock_alerts
