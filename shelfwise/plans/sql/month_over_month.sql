-- Latest month's revenue and growth over the previous calendar month.
WITH m AS (SELECT date_trunc('month', sale_date) AS mon, SUM(total_amount) AS rev FROM sale_records GROUP BY 1),
l AS (SELECT date_trunc('month', MAX(sale_date)) AS this_m FROM sale_records),
t AS (
    SELECT strftime(l.this_m, '%Y-%m') AS month,
           CAST(COALESCE(SUM(m.rev) FILTER (WHERE m.mon = l.this_m), 0) AS DECIMAL(24,2)) AS this_month_revenue,
           CAST(COALESCE(SUM(m.rev) FILTER (WHERE m.mon = l.this_m - INTERVAL 1 MONTH), 0) AS DECIMAL(24,2)) AS prev_month_revenue
    FROM l LEFT JOIN m ON true GROUP BY l.this_m
)
SELECT month, this_month_revenue, prev_month_revenue,
       round_even(CAST(this_month_revenue - prev_month_revenue AS DOUBLE)
                  / CAST(NULLIF(prev_month_revenue, 0) AS DOUBLE) * 100 * 100, 0) / 100 AS mom_growth_pct
FROM t
