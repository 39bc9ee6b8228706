-- Product classes after writing back a fresh ABC and velocity analysis.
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
), vel_months AS (
    SELECT product_id, date_trunc('month', sale_date) AS mon, SUM(quantity_sold) AS units,
           MAX(sale_date) AS last_d
    FROM sale_records GROUP BY 1, 2
), vel_products AS (
    SELECT product_id, AVG(CAST(units AS DOUBLE)) AS avg_monthly_units,
           CAST(MAX(last_d) AS DATE) AS last_sale_date
    FROM vel_months GROUP BY product_id
), vel AS (
    SELECT v.product_id, v.avg_monthly_units, v.last_sale_date,
           CASE WHEN v.last_sale_date < c.cutoff THEN 'dead'
                WHEN v.avg_monthly_units >= 30 THEN 'fast'
                WHEN v.avg_monthly_units >= 5 THEN 'slow'
                ELSE 'dead' END AS stock_classification
    FROM vel_products v, (SELECT CAST(MAX(sale_date) AS DATE) - 90 AS cutoff FROM sale_records) c
)
SELECT p.id, CASE WHEN a.product_id IS NOT NULL THEN a.abc_class ELSE p.abc_class END AS abc_class,
       CASE WHEN a.product_id IS NOT NULL THEN v.stock_classification ELSE p.stock_classification END AS stock_classification
FROM catalog_products p LEFT JOIN abc a ON a.product_id = p.id LEFT JOIN vel v ON v.product_id = p.id
ORDER BY p.id
