-- 30-day daily forecasts with heuristic bounds for every fitted product.
WITH fit_daily AS (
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
)
SELECT product_id, horizon_day, forecast_date, round_even(p * 10, 0) / 10 AS predicted,
       round_even(GREATEST(p - mae, 0.0) * 10, 0) / 10 AS lower_bound, round_even((p + mae) * 10, 0) / 10 AS upper_bound
FROM forecast_p ORDER BY product_id, horizon_day
