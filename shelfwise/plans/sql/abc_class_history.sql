-- Monthly changes of ABC class, judged on the revenue of the last twelve months.
WITH span AS (
    SELECT date_trunc('month', MIN(sale_date)) AS lo, date_trunc('month', MAX(sale_date)) AS hi FROM sale_records
), months AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span
), monthly AS (
    SELECT product_id, date_trunc('month', sale_date) AS sold, SUM(total_amount) AS revenue FROM sale_records GROUP BY ALL
), windows AS (
    SELECT m, product_id, SUM(revenue) AS revenue
    FROM months JOIN monthly ON sold <= m AND sold > m - INTERVAL 12 MONTH GROUP BY ALL
), ranked AS (
    SELECT *, SUM(revenue) OVER (PARTITION BY m) AS total,
           SUM(revenue) OVER (PARTITION BY m ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS running
    FROM windows
), classed AS (
    SELECT m, product_id, revenue, CASE WHEN total <> 0 AND running * 100 <= total * 80 THEN 'A'
                                        WHEN total <> 0 AND running * 100 <= total * 95 THEN 'B' ELSE 'C' END AS class
    FROM ranked
), complete AS (
    SELECT months.m, p.product_id, c.class, COALESCE(c.revenue, 0) AS revenue,
           LAG(c.class) OVER (PARTITION BY p.product_id ORDER BY months.m) AS before
    FROM months CROSS JOIN (SELECT DISTINCT product_id FROM monthly) p
    LEFT JOIN classed c ON c.m = months.m AND c.product_id = p.product_id
)
SELECT strftime(m, '%Y-%m') AS month, product_id, before AS previous_class, class AS abc_class, CAST(revenue AS DECIMAL(24,2)) AS revenue_inr
FROM complete WHERE before IS DISTINCT FROM class
