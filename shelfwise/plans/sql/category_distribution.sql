-- Every category with active product count, revenue and share of revenue.
WITH s AS (SELECT product_id, SUM(total_amount) AS rev FROM sale_records GROUP BY product_id),
pc AS (
    SELECT p.category_id, COUNT(*) AS n, SUM(s.rev) AS rev
    FROM catalog_products p LEFT JOIN s ON s.product_id = p.id WHERE p.is_active GROUP BY p.category_id
), r AS (
    SELECT c.id, c.name AS category, CAST(COALESCE(pc.n, 0) AS BIGINT) AS product_count,
           CAST(pc.rev AS DECIMAL(24,2)) AS revenue_inr
    FROM product_categories c LEFT JOIN pc ON pc.category_id = c.id
)
SELECT id, category, product_count, revenue_inr,
       CAST(ROUND(CAST(revenue_inr AS DECIMAL(38,10)) * 100 / NULLIF(SUM(revenue_inr) OVER (), 0), 2) AS DOUBLE) AS revenue_pct
FROM r ORDER BY revenue_inr DESC NULLS LAST, id
