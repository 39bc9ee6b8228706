-- Monthly trend with growth over the previous month that has sales.
WITH m AS (
    SELECT strftime(sale_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr,
           CAST(SUM(quantity_sold) AS BIGINT) AS units
    FROM sale_records GROUP BY 1
), g AS (SELECT *, LAG(revenue_inr) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue_inr, units,
       round_even(CAST(revenue_inr - prev AS DOUBLE) / CAST(NULLIF(prev, 0) AS DOUBLE) * 100 * 100, 0) / 100 AS mom_growth_pct
FROM g ORDER BY month
