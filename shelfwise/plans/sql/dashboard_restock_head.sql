-- The first five restocking recommendations with their position.
WITH rec AS (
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
    ), dos_demand AS (
        SELECT product_id, CAST(SUM(quantity_sold) AS DOUBLE) / COUNT(*) AS demand
        FROM sale_records GROUP BY product_id
    ), dos_base AS (
        SELECT p.id, p.name, p.quantity_in_stock, p.reorder_level,
               COALESCE(d.demand, CAST(0.1 AS DOUBLE)) AS avg_daily_demand
        FROM catalog_products p LEFT JOIN dos_demand d ON d.product_id = p.id
    ), dos_days AS (
        SELECT *, round_even(quantity_in_stock / avg_daily_demand * 10, 0) / 10 AS days_of_supply FROM dos_base
    ), dos AS (
        SELECT id, name, quantity_in_stock, reorder_level, avg_daily_demand, days_of_supply,
               CASE WHEN days_of_supply < 7 THEN 'critical' WHEN days_of_supply < 30 THEN 'low'
                    WHEN days_of_supply <= 90 THEN 'normal' ELSE 'overstock' END AS dos_status
        FROM dos_days
    ), fit_daily AS (
        SELECT product_id, sale_date, CAST(SUM(quantity_sold) AS DOUBLE) AS y
        FROM sale_records GROUP BY product_id, sale_date
    ), fit_x AS (
        SELECT product_id, sale_date, y,
               CAST(sale_date - MIN(sale_date) OVER (PARTITION BY product_id) AS DOUBLE) AS x,
               COUNT(*) OVER (PARTITION BY product_id) AS n
        FROM fit_daily
    ), fit_u AS (
        SELECT *, x - AVG(x) OVER (PARTITION BY product_id) AS u, AVG(x) OVER (PARTITION BY product_id) AS mx,
               AVG(y) OVER (PARTITION BY product_id) AS my
        FROM fit_x WHERE n >= 14
    ), fit_m AS (
        SELECT *, AVG(u * u) OVER (PARTITION BY product_id) AS m2, AVG(u * u * u) OVER (PARTITION BY product_id) AS m3
        FROM fit_u
    ), fit_v AS (
        SELECT *, m3 / m2 AS k, u * u - (m3 / m2) * u - m2 AS v FROM fit_m
    ), fit_b AS (
        SELECT *, SUM(u * y) OVER (PARTITION BY product_id) / SUM(u * u) OVER (PARTITION BY product_id) AS b1,
               COALESCE(SUM(v * y) OVER (PARTITION BY product_id) / NULLIF(SUM(v * v) OVER (PARTITION BY product_id), 0), 0) AS b2
        FROM fit_v
    ), fit AS (
        SELECT product_id, CAST(COUNT(*) AS BIGINT) AS n_days, CAST(MAX(x) AS INTEGER) AS last_day,
               MAX(sale_date) AS last_sale_date,
               ANY_VALUE(my) - ANY_VALUE(b1) * ANY_VALUE(mx)
                   + ANY_VALUE(b2) * (ANY_VALUE(mx) * ANY_VALUE(mx) + ANY_VALUE(k) * ANY_VALUE(mx) - ANY_VALUE(m2)) AS c0,
               ANY_VALUE(b1) - ANY_VALUE(b2) * (2 * ANY_VALUE(mx) + ANY_VALUE(k)) AS c1,
               ANY_VALUE(b2) AS c2,
               ANY_VALUE(my) AS mean_units,
               AVG(ABS(y - (my + b1 * u + b2 * v))) AS mae
        FROM fit_b GROUP BY product_id
    ), model AS (
        SELECT *, LEAST(GREATEST(100 - 100 * mae / (mean_units + 1e-9), 0.0), 95.0) AS confidence_pct FROM fit
    ), horizon AS (
        SELECT CAST(i AS INTEGER) AS horizon_day FROM range(1, 31) t(i)
    ), forecast_p AS (
        SELECT m.product_id, h.horizon_day, CAST(m.last_sale_date + h.horizon_day AS DATE) AS forecast_date, m.mae,
               GREATEST(m.c0 + m.c1 * (m.last_day + h.horizon_day)
                        + m.c2 * (m.last_day + h.horizon_day) * (m.last_day + h.horizon_day), 0.0) AS p
        FROM model m, horizon h
    ),
    totals AS (SELECT product_id, CAST(round_even(SUM(p), 0) AS BIGINT) AS total FROM forecast_p GROUP BY product_id),
    r AS (
        SELECT d.id AS product_id, d.name AS product_name, d.quantity_in_stock AS current_stock, d.days_of_supply,
               a.abc_class, d.dos_status, v.stock_classification AS stock_class,
               CAST(COALESCE(t.total, 50) AS BIGINT) AS forecast_30d_qty, d.reorder_level
        FROM dos d LEFT JOIN abc a ON a.product_id = d.id LEFT JOIN vel v ON v.product_id = d.id
             LEFT JOIN totals t ON t.product_id = d.id
        WHERE d.dos_status IN ('critical', 'low')
    )
    SELECT product_id, product_name, current_stock, days_of_supply, abc_class, dos_status, stock_class, forecast_30d_qty,
           CAST(GREATEST(CAST(floor(1.2 * forecast_30d_qty) AS BIGINT), CAST(reorder_level * 3 AS BIGINT)) AS BIGINT) AS restock_qty,
           CASE abc_class WHEN 'A' THEN 'HIGH' WHEN 'B' THEN 'MEDIUM' ELSE 'LOW' END AS priority,
           'Only ' || CAST(CAST(round_even(days_of_supply, 0) AS BIGINT) AS VARCHAR) || ' days of stock remaining. Forecast demand: '
               || CAST(forecast_30d_qty AS VARCHAR) || ' units/30 days.' AS reason
    FROM r
    ORDER BY CASE abc_class WHEN 'A' THEN 0 WHEN 'B' THEN 1 ELSE 2 END, days_of_supply, product_id
)
SELECT CAST(row_number() OVER (ORDER BY CASE priority WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END,
                                     days_of_supply, product_id) AS INTEGER) AS position,
       product_id, product_name, current_stock, days_of_supply, priority, restock_qty
FROM rec
ORDER BY position LIMIT 5
