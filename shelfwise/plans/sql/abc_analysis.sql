-- Pareto (ABC) classes of products by their share of total revenue.
WITH abc_revenue AS (
    SELECT product_id, SUM(total_amount) AS revenue FROM sale_records GROUP BY product_id
), abc_running AS (
    SELECT r.product_id, r.revenue, g.grand,
           SUM(r.revenue) OVER (ORDER BY r.revenue DESC, r.product_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM abc_revenue r, (SELECT SUM(total_amount) AS grand FROM sale_records) g
), abc AS (
    SELECT a.product_id, p.name, p.category_id,
           CAST(a.revenue AS DECIMAL(24,2)) AS total_revenue_inr,
           CASE WHEN a.grand <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(a.grand AS DOUBLE) * 100 END AS revenue_pct,
           CASE WHEN a.grand <> 0 THEN CAST(a.running AS DOUBLE) / CAST(a.grand AS DOUBLE) * 100 END AS cumulative_pct,
           CASE WHEN a.grand <> 0 AND a.running * 100 <= a.grand * 80 THEN 'A'
                WHEN a.grand <> 0 AND a.running * 100 <= a.grand * 95 THEN 'B'
                ELSE 'C' END AS abc_class
    FROM abc_running a LEFT JOIN catalog_products p ON p.id = a.product_id
)
SELECT * FROM abc ORDER BY total_revenue_inr DESC, product_id
