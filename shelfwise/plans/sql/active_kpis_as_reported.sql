-- Active-product figures with stock value and low-stock count weighted by sale lines.
WITH s AS (SELECT product_id, SUM(total_amount) AS rev, COUNT(*) AS n FROM sale_records GROUP BY product_id),
a AS (SELECT p.*, s.rev, s.n, GREATEST(COALESCE(s.n, 0), 1) AS w
      FROM catalog_products p LEFT JOIN s ON s.product_id = p.id WHERE p.is_active)
SELECT CAST(COALESCE(SUM(rev), 0) AS DECIMAL(24,2)) AS total_revenue_inr,
       CAST(COALESCE(SUM(quantity_in_stock * cost_price * w), 0) AS DECIMAL(24,2)) AS inventory_value_inr,
       CAST(COALESCE(SUM(w) FILTER (WHERE quantity_in_stock <= reorder_level), 0) AS BIGINT) AS low_stock_items,
       CAST(COUNT(*) AS BIGINT) AS total_products, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_sales_records
FROM a
